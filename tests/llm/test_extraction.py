"""Main text of invented web pages, against the paragraphs they were made from."""

from __future__ import annotations

import html
import random

import pytest

from clicklab.llm import extraction


def _sentence(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(("river", "stone", "cloud", "amber", "R&D", "café", "<b>", "walks", "nine", "ships")) + str(draw.randint(0, 99)) for _ in range(n))


def _plain_layout(draw: random.Random, k: int, paragraphs: list[str]) -> str:
    """A page of nameless boxes: only other pages of the site tell its menu and notices from its text."""
    links = "".join(f'<div><a href="/{j}">{_sentence(draw, 3).replace("<b>", "")}</a></div>' for j in range(draw.randint(4, 9)))
    body = "".join(f"<p>{html.escape(p)}" for p in paragraphs)
    return f'<html><body><div class="x1">{links}</div><div class="x2"><p>All rights are ours.</p>{body}</div><div class="x3">Made by hand, printed by night.</div></body></html>'


def _named_layout(draw: random.Random, k: int, paragraphs: list[str]) -> str:
    body = "".join(f"<p>{html.escape(p)}</p>\n" for p in paragraphs[1:])
    return (
        f'<!DOCTYPE html><head><title>{k}</title><script>var t="<p>no</p>";</script><body class="has-sidebar"><header>Top</header><nav><a>Home</a></nav>'
        f"<article><h1>{html.escape(paragraphs[0])}</h1><!-- <p>none</p> -->{body}<div class='ad'>Buy {k}</div><form>Name <input></form>"
        f'<section id="comments"><p>First!</p></section></article><aside>More {k}</aside><footer>&copy; us</footer>'
    )


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    """(page_id, url, html, expected text)."""
    draw = random.Random(3)
    out = []
    for k in range(60):
        layout, host = ((_plain_layout, "boxes.example.org"), (_named_layout, f"host{k % 9}.example.com"))[k % 2]
        paragraphs = [_sentence(draw, draw.randint(5, 40)) for _ in range(draw.randint(1, 6))]
        out.append((k, f"https://{host}/{k}", layout(draw, k, paragraphs), "\n\n".join(paragraphs)))
    copied = [_sentence(draw, 20) for _ in range(4)]
    out += [(100 + k, f"http://copies.example.net/{k}", f"<html><body><div><h1>{copied[0]}</h1>" + "".join(f"<p>{c}</p>" for c in copied[1:]), "\n\n".join(copied).replace("<b>", "")) for k in range(12)]
    out += [(200, None, None, ""), (201, "x", "", ""), (202, "http:///", "just <i>one</i>&nbsp;line<br>here", "just one line here"), (203, "", "<" * 3000, None), (204, None, "<div>" * 3000 + "deep", "deep")]
    return [*out, out[0]]


def test_main_text(spark, pages):
    rows = spark.createDataFrame([(*p[:3], 1, "x") for p in pages], "page_id long, url string, html string, site int, text string")
    got = extraction.extract_text(rows).collect()
    assert sorted(r.page_id for r in got) == sorted(p[0] for p in pages)
    want = {p[0]: p[3] for p in pages}
    for r in got:
        if want[r.page_id] is not None:
            assert r.text == want[r.page_id], r.page_id
    assert extraction.extract_text(rows.limit(0)).count() == 0


def test_template_needs_the_site(pages):
    """Without its site's template, a page of nameless boxes keeps its menu."""
    alone = extraction.main_text(pages[0][2])
    assert pages[0][3] in alone and "All rights are ours." in alone

"""Main text of web pages, by templates deduced from the pages of a site.

A page is a sequence of tokens: its elements, each named by its path from the
root, and its runs of text. Tokens that occur equally often on every page of a
site share an occurrence vector; those of one vector form an equivalence class.
A class that occurs once on each of its pages is layout: its elements nest into
the site's template, and what pages put between them are the template's slots.
Elements with other vectors, such as the paragraphs of an article, belong to the
slot around them. A slot that holds links rather than prose goes, and so does
text that is itself a part of the layout. Names that HTML or its authors give to
elements (``nav``, ``class="comments"``) settle the rest.

Vectors are never built. Each page adds a hash of itself and of the token's count
to a sum, and equal sums stand for equal vectors, so that a site may have any
number of pages.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklab.llm.tables import small_side

#: A comment, a declaration, or a tag with its attributes.
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
#: Elements whose content is no markup, and those of them that hold text for a reader: none.
RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp".split())
VOID = frozenset("area base col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that another of their kind, or of the second set, closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table select menu".split())
MAIN = frozenset("article main".split())
HEAD = frozenset("head meta link base title style script noscript template".split())
#: Elements and roles that are no part of an article.
ASIDE = frozenset("head nav footer aside form button select dialog menu svg canvas audio video object".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
#: Words in class names and ids of what surrounds an article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr menu modal nav navbar "
    "navigation newsletter notice notices pagination popup promo promotion recommended related share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Such words that an article may use for its own title.
HEADER_WORDS = frozenset("header masthead".split())
#: Before such words these speak of the element's surroundings, as in ``has-sidebar``.
AROUND_WORDS = frozenset("has with no without".split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Sites with fewer pages are taken together, and a layout is known from this many pages.
SITE_PAGES = 10
#: Percent of link text from which a slot counts as a menu.
LINK_PERCENT = 60


@dataclass
class Element:
    key: int
    parent: int
    name: str
    aside: bool = False
    main: bool = False


@dataclass
class Page:
    """Elements in page order, and text runs as (element, block, text, in a link)."""

    elements: list[Element] = field(default_factory=lambda: [Element(0, -1, "")])
    runs: list[tuple[int, int, str, bool]] = field(default_factory=list)


def _key(text: str, start: int = 0) -> int:
    """A 62-bit hash that doesn't depend on the process."""
    return int.from_bytes(hashlib.blake2b(f"{start} {text}".encode("utf-8", "replace"), digest_size=8).digest()) >> 2


_NAMES: dict[tuple[int, str], int] = {}


def _path_key(parent: int, name: str) -> int:
    known = _NAMES.get((parent, name))
    if known is None:
        if len(_NAMES) > 100_000:
            _NAMES.clear()
        known = _NAMES[parent, name] = _key(name, parent)
    return known


def parse(source: str) -> Page:
    """The elements and text runs of a page, whatever tags it forgets to close."""
    page, stack, block, link, at = Page(), [0], 0, False, 0
    elements, runs = page.elements, page.runs
    while True:
        tag = MARKUP.search(source, at)
        if (text := source[at : tag.start() if tag else len(source)]) and not (text.isspace() and not runs):
            runs.append((stack[-1], block, text, link))
        if not tag:
            return page
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW and not tag[1]:
            end = re.compile(f"</{re.escape(name)}\\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            block += name not in INLINE
            continue
        if name == "a":
            link = not tag[1]
        if name == "br":
            runs.append((stack[-1], block, " ", link))
        if name in INLINE:
            continue
        block += 1
        if tag[1]:
            open_names = [elements[e].name for e in stack]
            if name in open_names[1:]:
                del stack[len(stack) - 1 - open_names[::-1].index(name) :]
            continue
        if elements[stack[-1]].name == "head" and name not in HEAD or elements[stack[-1]].name == "p":
            stack.pop()
        for k in range(len(stack) - 1, 0, -1):
            other = elements[stack[k]].name
            if other in CLOSES.get(name, ()):
                del stack[k:]
                break
            if other in HOLDERS:
                break
        if name in VOID:
            continue
        marks = {k.lower(): (v or "").strip("\"'") for k, v in ATTRIBUTE.findall(tag[3])} if tag[3] else {}
        named = f"{marks.get('id', '')} {marks.get('class', '')}".strip()
        parent = elements[stack[-1]]
        words = {w.lower() for w in NAME_WORD.findall(named)}
        words = words if words.isdisjoint(AROUND_WORDS) else set()
        in_main = parent.main or name in MAIN or marks.get("role") == "main" or marks.get("itemprop") == "articleBody"
        heads = (name == "header" or words & HEADER_WORDS) and not in_main
        aside = parent.aside or name in ASIDE or name not in ("html", "body") and bool(words & ASIDE_WORDS or heads) or marks.get("role") in ROLES or "hidden" in marks
        elements.append(Element(_path_key(parent.key, f"{name} {marks.get('class', '')}"), stack[-1], name, aside, in_main))
        stack.append(len(elements) - 1)


def _tokens(page: Page) -> tuple[Counter, Counter, Counter]:
    """How often each token occurs, and the letters and link letters inside each element."""
    count = Counter(e.key for e in page.elements)
    letters, linked = Counter(), Counter()
    for at, _, text, link in page.runs:
        size = len(text.strip())
        if not size or page.elements[at].aside:
            continue
        own = _text_key(page, at, text)
        count[own] += 1
        letters[own] += size
        while at >= 0:
            key = page.elements[at].key
            letters[key] += size
            linked[key] += size * link
            at = page.elements[at].parent
    return count, letters, linked


def _text_key(page: Page, at: int, text: str) -> int:
    return _key(" ".join(text.split()), page.elements[at].key) | 1 << 62


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each site and token: pages, occurrences, a sum that stands for the occurrence vector, letters and link letters."""
    for batch in batches:
        total: dict[tuple[int, int], list[int]] = {}
        for site, source in zip(batch.column("site").to_pylist(), batch.column("html")):
            page = parse(source.as_py() or "")
            count, letters, linked = _tokens(page)
            own = hash(tuple(sorted(count.items())))  # of numbers only, so equal in all processes
            for key, n in count.items():
                sums = total.setdefault((site, key), [0] * 5)
                for k, x in enumerate((1, n, hash((own, n)) & 0xFFFFFFFF, letters[key], linked[key])):
                    sums[k] += x
        keys = np.array(list(total), np.int64).reshape(-1, 2)
        sums = np.array(list(total.values()), np.int64).reshape(-1, 5)
        columns = [pa.array(np.ascontiguousarray(c)) for c in (*keys.T, *sums.T)]
        yield pa.RecordBatch.from_arrays(columns, ["site", "token", "pages", "hits", "vector", "letters", "linked"])


def template_noise(pages: DataFrame) -> DataFrame:
    """(site, menus, notices): elements of each site's template whose slots hold links, and texts that are layout.

    ``pages`` has ``site`` and ``html``.
    """
    fields = "site long, token long, pages long, hits long, vector long, letters long, linked long"
    sums = [F.sum(c).alias(c) for c in ("pages", "hits", "vector", "letters", "linked")]
    tokens = pages.select("site", "html").mapInArrow(_count, fields).groupBy("site", "token").agg(*sums)
    once = tokens.where((F.col("pages") >= SITE_PAGES) & (F.col("hits") == F.col("pages")))
    is_text = F.col("token") >= 1 << 62
    layout = F.count_if(~is_text).over(Window.partitionBy("site", "vector")) > 1  # the class has elements beside the one token
    menu = ~is_text & (100 * F.col("linked") >= LINK_PERCENT * F.col("letters")) & (F.col("letters") > 0)
    found = once.withColumn("layout", layout).where(F.col("layout") & (is_text | menu | (F.col("token") == 0)))
    pick = lambda use: F.collect_list(F.when(use, F.col("token")))
    both = [F.sum(F.when(use, F.col("letters"))) for use in (is_text, F.col("token") == 0)]
    # A site whose pages share most of their text has copies of one article there, and no notices.
    notices = F.when(2 * both[0] < both[1], pick(is_text)).otherwise(F.array().cast("array<long>"))
    return found.groupBy("site").agg(pick(~is_text & menu).alias("menus"), notices.alias("notices"))


def main_text(source: str, menus: frozenset[int] = frozenset(), notices: frozenset[int] = frozenset()) -> str:
    """The blocks of a page's main text, with an empty line between them."""
    page = parse(source)
    gone = []
    for e in page.elements:
        gone.append(e.aside or e.parent >= 0 and gone[e.parent] or e.key in menus and e.name not in ("html", "body", *MAIN))
    kept = [r for r in page.runs if not gone[r[0]]]
    if any(page.elements[r[0]].main and r[2].strip() for r in kept):
        kept = [r for r in kept if page.elements[r[0]].main]
    if notices:
        kept = [r for r in kept if _text_key(page, r[0], r[2]) not in notices]
    blocks: dict[int, list[str]] = {}
    for _, block, text, _ in kept:
        blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks.values())
    return "\n\n".join(x for x in lines if x)


def _extract(keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[int, tuple[frozenset[int], frozenset[int]]] = {}
            texts = []
            for k, (site, source) in enumerate(zip(batch.column("site").to_pylist(), batch.column("html"))):
                if site not in known:
                    known[site] = tuple(frozenset(batch.column(c)[k].as_py() or ()) for c in ("menus", "notices"))
                texts.append(main_text(source.as_py() or "", *known[site]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(texts, pa.string())], [*keep, "text"])

    return run


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text) for each row of ``pages``: the main text of its html.

    Blocks come in page order with an empty line between them; white space
    inside a block is one space, and character references are decoded. If a
    page has an ``article`` or ``main`` element, text outside of it goes.

    Null or empty html: an empty text. Pages without a host, and those of hosts
    with fewer than ``SITE_PAGES`` pages, are taken as one site. Repeated rows
    give repeated rows; other columns are ignored.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    host = F.xxhash64(F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]*://([^/?#]*)", 1), F.lit(""))))
    pages = pages.withColumn("host", host)
    large = small_side(pages.groupBy("host").count().where(F.col("count") >= SITE_PAGES).select("host", F.col("host").alias("site")))
    pages = pages.join(large, "host", "left").withColumn("site", F.coalesce("site", F.lit(0)))
    noise = small_side(template_noise(pages), 100_000)
    known = pages.join(noise, "site", "left").select("page_id", "url", "site", "html", "menus", "notices")
    id_type = pages.schema["page_id"].dataType.simpleString()
    return known.mapInArrow(_extract(["page_id", "url"]), f"page_id {id_type}, url string, text string")

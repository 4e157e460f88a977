"""Alignment of two tokenizers against a plain version that reads whole texts."""

from __future__ import annotations

import os
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicklab.llm import alignment

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def plain():
    """(tokens of A, tokens of B, groups, links) of a text; empty if the tokens don't spell it."""
    a, b = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    spelled = alignment.byte_level_spellings(BYTES), alignment.piece_spellings(b)

    def run(text: str | None) -> tuple[list, list, list, list]:
        ids = (a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or ""))
        if not text or any(b"".join(s[i] for i in x) != (" " + text).encode() for s, x in zip(spelled, ids)):
            return [], [], [], []
        ends = [list(accumulate(len(s[i]) for i in x)) for s, x in zip(spelled, ids)]
        tokens = sorted((end, kind, i) for kind in (0, 1) for end, i in zip(ends[kind], ids[kind]))
        common, own, groups, links = set(ends[0]) & set(ends[1]), ([], []), [], []
        for end, kind, i in tokens:
            own[kind].append(i)
            if end in common and kind:
                groups.append("|".join(",".join(map(str, x)) for x in own))
                links.append((own[0][-1], own[1][-1]))
                own = [], []
        return *ids, groups, links

    return run


def _texts() -> list[str | None]:
    """Invented odd texts: nulls, repeats, marks of the tokenizers themselves, long runs and long texts."""
    prose = " ".join(f"word{k % 97} über {k} straße, naïve--{k * 7919}\n" + "  " * (k % 3) for k in range(900))
    return [None, "", " ", "  two  spaces ", "plain words", "plain words", "<|endoftext|> is text", "a ▁ b", "\x00\t\r\n", "日本語の文章 😀🏽 한국어",
            prose, prose + "x" * 5000 + " " + prose, "y" * 9000, " " * 3000 + "z", "don't we'll I'd 's"]


def test_alignment(spark, plain):
    texts = _texts()
    df = spark.createDataFrame([(k if k else None, t, 1, "x") for k, t in enumerate(texts)], "doc_id long, text string, row int, links string")
    want = [plain(t) for t in texts]
    count = Counter(x for _, _, _, links in want for x in links)
    most: dict[int, int] = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    for size in (alignment.RANGE, 700):  # the second cuts long texts into many ranges
        aligned = alignment.align(df, BYTES, PIECES, size=size, reach=100)
        got = {r.doc_id or 0: r for r in alignment.count_links(aligned).collect()}
        assert len(got) == len(texts)
        for k, (a, b, groups, links) in enumerate(want):
            r = got[k]
            assert (r.n_a, r.n_b, r.n_groups, r.groups) == (len(a), len(b), len(groups), ";".join(groups)), k
            assert (r.n_best, r.count_sum) == (sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links))
    assert alignment.count_links(alignment.align(df.limit(0), BYTES, PIECES)).count() == 0


@cache
def _aligner() -> alignment.Aligner:
    return alignment.Aligner(BYTES, PIECES)


@settings(max_examples=60, deadline=None)
@given(st.text("ab1 .\né😀", min_size=1, max_size=60), st.lists(st.integers(1, 70), max_size=4), st.booleans())
def test_join_is_associative(text, cuts, from_left):
    """Any byte ranges of a text join to the fragment of the whole, in any order of joins."""
    aligner = _aligner()
    data = " " + text
    limits = sorted({0, len(data.encode()), *(c for c in cuts if c < len(data.encode()))})
    n = len(limits) - 1
    at = lambda *x: np.array(x, np.int64)
    rows = aligner([data] * n, at(*limits[:-1]), at(*limits[1:]), at(*limits[:-1]) == 0).to_pylist()
    parts = [alignment.Fragment(**r) for r in rows]
    while len(parts) > 1:
        k = 0 if from_left else len(parts) - 2
        parts[k : k + 2] = [alignment.join(*parts[k : k + 2])]
    (whole,) = aligner([data], at(0), at(1 << 40), at(0) == 0).to_pylist()
    assert parts[0] == alignment.Fragment(**whole)
    assert not whole["suffix_a"] and not whole["prefix_b"]

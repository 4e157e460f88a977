"""Jobs over the tables of a data folder, with nulls and repeated rows."""

from __future__ import annotations

import html
import re

import numpy as np
from pyspark.sql import functions as F

from clicklab.llm import jobs
from clicklab.sources.tables import read_table


def test_articles(spark, odd):
    """The pages of this table hold their text in one article element."""
    pages = {r.page_id: r.html or "" for r in read_table(spark, odd, "pages").select("page_id", "html").collect()}
    rows = jobs.extract_articles(spark, odd).collect()
    assert {r.page_id for r in rows} == set(pages)
    for r in rows:
        article = re.search("<article>(.*)</article>", pages[r.page_id], re.S)
        plain = html.unescape(re.sub("<[^>]*>", " ", article[1])) if article else ""
        assert r.text.split() == plain.split() and r.n_chars == len(r.text)


def test_token_alignment(spark, odd):
    docs = read_table(spark, odd, "documents")
    rows = jobs.align_tokenizers(spark, odd)
    assert rows.count() == docs.count()
    sums = rows.agg(F.sum("n_links"), F.sum("n_groups"), *[F.count_if(F.expr(x)) for x in ("n_groups > least(n_a, n_b)", "n_best > n_links or count_sum < n_links")]).first()
    assert sums[0] == sums[1] > 0 and sums[2] == sums[3] == 0
    empty = docs.where("text is null or text = ''").count()
    assert rows.where("n_a = 0 and n_b = 0 and groups_sha256 = '' and count_sum = 0").count() >= empty


def test_hard_negatives(spark, odd):
    known = {}
    for r in read_table(spark, odd, "embeddings").select("vec_id", "embedding", "label").collect():
        if r.label is not None and r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding):
            known[r.vec_id] = ((r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, np.floor(256 * np.array(r.embedding, np.float64)).astype(np.int64))
    want = set()
    for a, (label, v) in known.items():
        if a % 50 == 0:
            scored = sorted((-int(v @ w), i, other == label) for i, (other, w) in known.items() if i != a)
            for s, p, _ in [x for x in scored if x[2]][:5]:
                fits = [(i, -t) for t, i, same in scored if not same and 50 * -s <= 100 * -t <= 95 * -s]
                want |= {(a, p, k, i, -s, t) for k, (i, t) in enumerate(fits[:3], 1)}
    assert {tuple(r) for r in jobs.mine_hard_negatives(spark, odd).collect()} == want and want

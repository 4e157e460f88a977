"""Per-fold hybrid encoders against a brute-force pandas version on the small tables."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from clicklab.fields import SPARSE
from clicklab.functions import clean_label
from clicklab.operators import reshape, vocab
from clicklab.plans import encoding
from clicklab.sources.tables import impressions


def _row_shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_cells_are_shuffled_once_and_without_empty_fields(spark, monkeypatch):
    """A small lookup table is broadcast, so only the way back to rows is a shuffle; a large one gives the same."""
    rows = [(i, "train" if i % 4 else "test", *[None if (i + k) % 7 == 0 else f"v{(i * k) % 11}" for k in range(26)]) for i in range(200)]
    df = spark.createDataFrame(rows, "imp_id long, split string, " + ", ".join(f"{c} string" for c in SPARSE))
    train = df.where("split = 'train'")
    jobs = [lambda: vocab.label_encode(df, train), lambda: vocab.collapse_rare(df, train)]
    small = [job() for job in jobs]
    assert _row_shuffles(small[1]) == 1
    want = [sorted(got.collect()) for got in small]
    monkeypatch.setattr(reshape, "BROADCAST_ROWS", 0)
    assert [sorted(job().collect()) for job in jobs] == want
    kept = {f"C{k + 1}": {v for v, n in Counter(r[k + 2] or "-1" for r in rows if r[1] == "train").items() if n >= 5} for k in range(26)}
    for row in want[1]:
        values = [r or "-1" for r in rows[row.imp_id][2:]]
        assert list(row[1:]) == [v if v in kept[c] else "Rare" for c, v in zip(SPARSE, values)]


def test_strict_codes_shuffle_cells_once(spark, tmp_path):
    """Rare values share a class, and a test value without one stops the job."""
    rows = [(i, "test" if i >= 40 else "train", *["abcdefgh"[i % 8] if i % 8 < 2 else f"only {i}"] * 26) for i in range(48)]
    schema = "imp_id long, split string, " + ", ".join(f"{c} string" for c in SPARSE)
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/a/impressions.parquet")
    got = encoding.label_encode_strict(spark, f"{tmp_path}/a")
    assert _row_shuffles(got) == 1
    assert {r.imp_id: (r.C1, r.C26) for r in got.collect()} == {i: ({0: 1, 1: 2}.get(i % 8, 0),) * 2 for i in range(48)}
    whole = [r for r in rows if r[0] % 8 < 2]
    spark.createDataFrame([*whole, (99, "test", *["new"] * 26)], schema).write.parquet(f"{tmp_path}/b/impressions.parquet")
    with pytest.raises(vocab.UnknownCategoryError, match="C1, C10"):
        encoding.label_encode_strict(spark, f"{tmp_path}/b")

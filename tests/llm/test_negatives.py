"""Hard negatives against a brute-force search over small invented vectors."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from clicklab.llm import negatives


def _rows() -> list[tuple]:
    """Clusters by label, copies, ties, shorter vectors, and rows that take no part."""
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(7)] for _ in range(4)]
    rows = []
    for i in range(240):
        label = i % 4 if i % 11 else 2  # one label is more frequent
        mixed = [a + 0.7 * b + draw.gauss(0, 0.3) for a, b in zip(centres[label], centres[(label + 1) % 4])]
        rows.append((i, label, mixed))
    rows += [(300 + k, k % 2, rows[8][2]) for k in range(12)]
    rows += [(400, 1, rows[5][2][:4]), (401, 1, []), (405, 3, [1e6] * 7)]
    odd = [(410, None, rows[0][2]), (420, 1, None), (430, 1, [1.0, None]), (440, 1, [math.nan] * 7), (450, 1, [math.inf] * 7), (None, 1, rows[0][2])]
    return [*rows, rows[10], *odd]


def _expected(rows: list[tuple]) -> list[tuple]:
    known = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            known[i] = (label, [math.floor(256 * x) for x in vector])
    out = []
    for a, (label, v) in known.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in known.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(i, -t) for t, i, other in scored if other != label and 50 * -s <= 100 * -t <= 95 * -s]
            out += [(a, p, rank, i, -s, t) for rank, (i, t) in enumerate(fits[:3], 1)]
    return sorted(out)


def test_hard_negatives(spark):
    rows = _rows()
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, label int, embedding array<double>, id string, a int")
    want = _expected(rows)
    assert len(want) > 100
    for bucket_rows in (250_000, 7):  # the second deals anchors over several tiles
        got = negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, bucket_rows=bucket_rows)
        assert sorted(map(tuple, got.collect())) == want
    assert negatives.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_products_are_exact():
    draw = np.random.default_rng(1)
    for shape, size in (((70, 67, 91), 300), ((33, 40, 35), 1 << 28), ((5, 64, 9), 300), ((0, 64, 9), 3)):
        a, b = draw.integers(-size, size, shape[:2]), draw.integers(-size, size, shape[1:])
        assert (negatives.multiply(a, b, leaf=8) == a @ b).all()

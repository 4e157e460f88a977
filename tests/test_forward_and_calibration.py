"""Validation forward in time, and scores turned into click rates."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklab.fields import DENSE, SPARSE
from clicklab.operators.calibration import recalibrate
from clicklab.plans.forward import validate_forward
from clicklab.session import checkpoint_root, work_dir


@pytest.fixture(scope="module")
def log(spark):
    """Made-up typed log rows of four days; C1 decides most clicks, and the first day has none."""
    checkpoint_root(spark)
    rows = spark.range(1200).withColumn("day", F.expr("date'2026-03-01' + cast(id div 300 as int)"))
    click = F.when(F.col("id") < 300, 0).otherwise(F.when(F.col("id") % 7 == 0, 1 - F.col("id") % 2).otherwise(F.col("id") % 2))
    fields = [F.lit(1.0).alias(c) for c in DENSE] + [F.when(F.lit(c == "C1"), F.concat(F.lit("v"), F.col("id") % 2)).alias(c) for c in SPARSE]
    return rows.select(F.concat(F.lit("day="), "day").alias("file_name"), (F.col("id") % 300 + 1).alias("line_no"), F.current_timestamp().alias("landed_at"), click.cast("int").alias("label"), *fields, "day").checkpoint()


def test_each_day_is_judged_by_earlier_days(spark, log):
    folder = work_dir(spark, "forward-test")
    got = {r.day.day: r for r in validate_forward(log, folder).collect()}
    assert {d: (r.train_rows, r.rows) for d, r in got.items()} == {2: (300, 300), 3: (600, 300), 4: (900, 300)}
    assert got[2].auc is None and got[2].logloss is None  # the day before it has one class
    stored = spark.read.parquet(folder).toPandas()
    for d in (3, 4):
        own = stored[stored.day == date(2026, 3, d)]
        assert len(own) == 300 and own.label.sum() == got[d].clicks
        gaps = own.p[own.label == 1].to_numpy()[:, None] - own.p[own.label == 0].to_numpy()
        assert got[d].auc == pytest.approx(((gaps > 0) + (gaps == 0) / 2).mean()) and got[d].auc > 0.8
    # Other labels on the last day leave the days before it as they were.
    changed = log.withColumn("label", F.when(F.col("day") == "2026-03-04", 1 - F.col("label")).otherwise(F.col("label")))
    again = {r.day.day: r for r in validate_forward(changed, work_dir(spark, "forward-test")).collect()}
    assert again[3] == got[3] and again[4].auc < 0.2


def test_recalibrated_scores_are_the_best_rising_fit(spark):
    checkpoint_root(spark)
    draw = np.random.default_rng(3)
    p = draw.integers(0, 40, 300) / 40
    y = (draw.random(300) < p**2).astype(int)
    known = spark.createDataFrame([("a", float(s), int(c)) for s, c in zip(p, y)], "model string, p double, y int")
    asked = [-1.0, 0.0, 0.31, 0.5, 0.512, 0.9, 2.0]
    scores = spark.createDataFrame([(k, m, s) for m in "ab" for k, s in enumerate(asked)], "row_id long, model string, p double")
    got = {r.row_id: r.calibrated for r in recalibrate(scores, known).collect()}
    # The fit at a point is the largest of the smallest means of runs that hold it.
    points = np.unique(p)
    mean = lambda a, b: y[(p >= points[a]) & (p <= points[b])].mean()
    best = [max(min(mean(a, b) for b in range(i, len(points))) for a in range(i + 1)) for i in range(len(points))]
    assert got == {k: pytest.approx(np.interp(s, points, best), abs=1e-12) for k, s in enumerate(asked)}

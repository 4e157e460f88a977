"""Raw click files, stored scores and score bands against hand-made rows and pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from clicklab.operators import metrics
from clicklab.plans import evaluation


def test_calibration_report_matches_pandas(spark, small):
    scores = pd.read_parquet(f"{small}/predictions.parquet").query("split == 'test'").drop_duplicates(["model", "row_id"])
    labels = pd.read_parquet(f"{small}/impressions.parquet", columns=["imp_id", "label"]).fillna({"label": 0})
    both = scores.merge(labels, left_on="row_id", right_on="imp_id")
    both["band"] = sum((both.p >= k / 10).astype(int) for k in range(1, 10))
    want = both.groupby(["model", "band"]).agg(rows=("p", "size"), clicks=("label", "sum"), mean_p=("p", "mean"))
    got = evaluation.calibration_report(spark, small).toPandas().set_index(["model", "band"]).sort_index()
    assert (got.rows == want.rows).all() and (got.clicks == want.clicks).all()
    assert np.allclose(got.mean_p, want.mean_p) and np.allclose(got.click_rate, want.clicks / want.rows)


def test_curve_area_is_the_pair_share(spark):
    rows = [("a", 0.9, 1), ("a", 0.5, 0), ("a", 0.5, 1), ("a", 0.1, 0), ("b", 0.3, 1), ("b", 0.7, 0), ("c", 0.2, 1)]
    got = metrics.curve_area(spark.createDataFrame(rows, "model string, p double, y int"), ["model"]).collect()
    assert {r.model: r.area for r in got} == {"a": 0.875, "b": 0.0, "c": None}

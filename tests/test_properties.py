"""Properties of jobs whose exact output is open: samples, folds, approximate metrics, models."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from clicklab.operators.folds import assign_folds, stratified_folds as folds_op
from clicklab.operators.metrics import roc_auc
from clicklab.plans import evaluation, profiling, runs, splitting
from clicklab.sources.tables import impressions


def _train_ids(spark, data_dir):
    return {r.imp_id for r in impressions(spark, data_dir).where("split = 'train'").select("imp_id").collect()}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_sample_rows_exact_size_and_reproducible(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    train = _train_ids(spark, data_dir)
    df = impressions(spark, data_dir).where("split = 'train'")
    from clicklab.operators.folds import sample_rows

    for n in (1, 7, len(train), len(train) + 10):
        got = [r.imp_id for r in sample_rows(df, n, 11).collect()]
        assert len(got) == len(set(got)) == min(n, len(train))
        assert set(got) <= train
        again = {r.imp_id for r in sample_rows(df, n, 11).collect()}
        assert again == set(got)


def test_sample_rows_depends_on_seed(spark, small):
    df = impressions(spark, small).where("split = 'train'")
    from clicklab.operators.folds import sample_rows

    a = {r.imp_id for r in sample_rows(df, 50, 1).collect()}
    b = {r.imp_id for r in sample_rows(df, 50, 2).collect()}
    assert a != b


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_holdout_split_size(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    n = len(_train_ids(spark, data_dir))
    parts = splitting.holdout_split(spark, data_dir).toPandas()
    assert len(parts) == n
    assert (parts["part"] == "holdout").sum() == math.ceil(0.2 * n - 1e-9)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stratified_folds_balance(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    df = impressions(spark, data_dir).where("split = 'train'")
    folds = folds_op(df, 5, 3).toPandas()
    labels = df.select("imp_id", F.coalesce("label", F.lit(0)).alias("y")).toPandas()
    m = folds.merge(labels, on="imp_id")
    assert len(m) == len(labels) and m["imp_id"].is_unique
    sizes = m.groupby("fold").size()
    assert sizes.max() - sizes.min() <= 1 and set(sizes.index) == set(range(5))
    for _, g in m.groupby("y"):
        per = g.groupby("fold").size().reindex(range(5), fill_value=0)
        assert per.max() - per.min() <= 1


def test_folds_do_not_depend_on_partitioning(spark, small):
    df = impressions(spark, small).where("split = 'train'")
    a = assign_folds(df, 5, 9).toPandas().sort_values("imp_id").reset_index(drop=True)
    b = assign_folds(df.repartition(7), 5, 9).toPandas().sort_values("imp_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_stratified_folds_fail_for_one_class(spark):
    # Made-up rows: every label is 0.
    df = spark.createDataFrame([(i, "train", 0) for i in range(20)], "imp_id long, split string, label int")
    with pytest.raises(ValueError):
        folds_op(df, 5, 1)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_curve_area_equals_auc(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    auc = {r.model: r.auc for r in evaluation.roc_auc(spark, data_dir).collect()}
    area = {r.model: r.area for r in evaluation.curve_area(spark, data_dir).collect()}
    assert auc.keys() == area.keys()
    for m in auc:
        if auc[m] is None:
            assert area[m] is None
        else:
            assert abs(auc[m] - area[m]) < 1e-9


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_approx_auc_within_bound(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    auc = {r.model: r.auc for r in evaluation.roc_auc(spark, data_dir).collect()}
    approx = {r.model: r.approx_auc for r in evaluation.approx_roc_auc(spark, data_dir).collect()}
    for m in auc:
        if auc[m] is not None:
            assert abs(auc[m] - approx[m]) <= 0.002


def test_approx_distinct_within_two_percent(spark, small):
    exact = {(r.feature): r.unique_count for r in profiling.sparse_profile(spark, small).collect()}
    approx = profiling.approx_distinct_values(spark, small).where("split = 'train'").collect()
    for r in approx:
        assert abs(r.approx_distinct - exact[r.feature]) <= 0.02 * max(exact[r.feature], 1) + 1e-9


def test_best_iteration_against_brute_force(spark, small):
    hist = pd.read_parquet(f"{small}/run_history.parquet").drop_duplicates(["run_id", "fold", "step"])
    models = pd.read_parquet(f"{small}/run_results.parquet").set_index("run_id")["model"].to_dict()
    want = {}
    for (run, fold), g in hist.sort_values("step").groupby(["run_id", "fold"]):
        patience = 50 if models.get(run) == "gbdt" else 1
        best_auc, best_step, stop = -1.0, None, g["step"].iloc[-1]
        for step, auc in zip(g["step"], g["val_auc"]):
            if auc > best_auc:
                best_auc, best_step = auc, step
            if step - best_step >= patience:
                stop = step
                break
        upto = g[g["step"] <= stop]
        top = upto[upto["val_auc"] == upto["val_auc"].max()].iloc[0]
        want[(run, fold)] = (int(top["step"]), int(stop))
    got = {(r.run_id, r.fold): (r.best_step, r.stop_step) for r in runs.best_iteration(spark, small).collect()}
    assert got == want

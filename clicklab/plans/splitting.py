"""Sampling and cross-validation jobs on train rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab.functions import clean_label, fill_category
from clicklab.operators import folds as FO
from clicklab.sources.tables import impressions


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return impressions(spark, data_dir).where(F.col("split") == "train")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 500_000, seed: int = 2026) -> DataFrame:
    """Exactly min(n, N) train rows without replacement."""
    return FO.sample_rows(_train(spark, data_dir), n, seed)


def holdout_split(spark: SparkSession, data_dir: str, share: float = 0.2, seed: int = 2026) -> DataFrame:
    """Train rows split into 'fit' and a holdout of ceil(share * N) rows."""
    return FO.holdout_split(_train(spark, data_dir), share, seed)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 2026) -> DataFrame:
    """Train rows dealt into k folds with equal class mix."""
    return FO.stratified_folds(_train(spark, data_dir), k, seed)


def smoothed_rate_oof(df: DataFrame, field: str = "C4", smoothing: float = 10.0, k: int = 5, seed: int = 2026) -> DataFrame:
    """Out-of-fold scores of a one-field smoothed click-rate model.

    Model f is fitted on train rows outside fold f: a value scores
    (s + m*g_f) / (n + m) from its rows there, g_f (their mean label) when
    unseen. Train rows in fold f get model f's score; test rows the mean of
    the k models. Per-value statistics are pivoted to k columns so that one
    join serves both train and test rows.
    """
    train = df.where(F.col("split") == "train")
    folds = FO.stratified_folds(train, k, seed)
    rows = df.select("imp_id", "split", clean_label("label").alias("y"), fill_category(field, "-1").alias("v"))
    rows = rows.join(folds, "imp_id", "left")
    tr = rows.where(F.col("split") == "train")
    fold_totals = {r.fold: (r.n, r.s) for r in tr.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s")).collect()}
    n_all = sum(v[0] for v in fold_totals.values())
    s_all = sum(v[1] for v in fold_totals.values())
    g = [(s_all - fold_totals.get(f, (0, 0))[1]) / (n_all - fold_totals.get(f, (0, 0))[0]) for f in range(k)]
    stats = tr.groupBy("v").pivot("fold", list(range(k))).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"))
    stats = stats.select(
        "v",
        *[F.coalesce(F.col(f"{f}_n"), F.lit(0)).alias(f"n{f}") for f in range(k)],
        *[F.coalesce(F.col(f"{f}_s"), F.lit(0)).alias(f"s{f}") for f in range(k)],
    )
    j = rows.join(stats, "v", "left")
    n_tot = sum((F.coalesce(F.col(f"n{f}"), F.lit(0)) for f in range(k)), F.lit(0))
    s_tot = sum((F.coalesce(F.col(f"s{f}"), F.lit(0)) for f in range(k)), F.lit(0))

    def model_score(f: int):
        n_out = n_tot - F.coalesce(F.col(f"n{f}"), F.lit(0))
        s_out = s_tot - F.coalesce(F.col(f"s{f}"), F.lit(0))
        return (s_out + F.lit(smoothing * g[f])) / (n_out + F.lit(smoothing))

    own = F.element_at(F.array(*[model_score(f) for f in range(k)]), F.col("fold") + 1)
    mean = sum((model_score(f) for f in range(k)), F.lit(0.0)) / k
    p = F.when(F.col("fold").isNotNull(), own).otherwise(mean)
    return j.select("imp_id", "split", F.col("fold").cast("int").alias("fold"), p.alias("p"))


def oof_predict(spark: SparkSession, data_dir: str, field: str = "C4", smoothing: float = 10.0, k: int = 5, seed: int = 2026) -> DataFrame:
    """Out-of-fold train scores and fold-averaged test scores of a one-field click-rate model."""
    return smoothed_rate_oof(impressions(spark, data_dir), field, smoothing, k, seed)


def rate_model_report(spark: SparkSession, data_dir: str, field: str = "C4", smoothing: float = 10.0) -> DataFrame:
    """How well a value's past click rate predicts clicks: out-of-fold and test AUC and log loss."""
    from clicklab.operators.metrics import auc_logloss

    df = impressions(spark, data_dir)
    scores = smoothed_rate_oof(df, field, smoothing)
    labels = df.select("imp_id", clean_label("label").alias("y"))
    s = scores.join(labels, "imp_id").withColumn("scope", F.when(F.col("split") == "train", "oof").otherwise("test"))
    return auc_logloss(s, ["scope"])

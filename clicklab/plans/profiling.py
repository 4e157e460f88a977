"""Profiling jobs over the impressions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab.fields import DENSE, SPARSE
from clicklab.functions import coerce_numeric, fill_category, fill_clip
from clicklab.operators import profile as P
from clicklab.operators.quantiles import approx_quantiles
from clicklab.operators.reshape import to_long
from clicklab.operators.target import target_stats as _target_stats
from clicklab.session import work_dir
from clicklab.sources.reports import write_profile
from clicklab.sources.tables import impressions, read_table


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return impressions(spark, data_dir).where(F.col("split") == "train")


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns per split."""
    return P.dataset_shape(impressions(spark, data_dir))


def click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, rows and click-through rate per split."""
    return P.click_rate(impressions(spark, data_dir))


def dense_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median, max and nulls of each dense field on train rows."""
    return P.dense_profile(impressions(spark, data_dir))


def sparse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, nulls and distinct ratio of each sparse field on train rows."""
    return P.sparse_profile(impressions(spark, data_dir))


def dense_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense fields, train beside test."""
    return P.dense_compare(impressions(spark, data_dir))


def sparse_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse fields, train beside test."""
    return P.sparse_compare(impressions(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every non-null value of every sparse field in train rows."""
    return P.value_counts(_train(spark, data_dir))


def target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clicks and click rate per sparse value on train rows, with the prior."""
    return _target_stats(_train(spark, data_dir))


def feasible_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest usable stratified fold count (at most 5) with class counts."""
    return P.feasible_folds(impressions(spark, data_dir))


def feature_spec(spark: SparkSession, data_dir: str, k: int = 20000, width: int = 10) -> DataFrame:
    """Input specification of the factorization network per field."""
    train = _train(spark, data_dir)
    long = to_long(train, [], SPARSE, lambda c: fill_category(c, "unk"))
    distinct = long.groupBy("feature").agg(F.countDistinct("value").alias("_d"))
    sparse = distinct.select(
        "feature",
        F.lit("sparse").alias("kind"),
        (F.least(F.col("_d"), F.lit(k)) + 1).cast("int").alias("vocabulary_size"),
        F.lit(width).cast("int").alias("width"),
    )
    dense = spark.range(len(DENSE)).select(
        F.element_at(F.array(*[F.lit(f) for f in DENSE]), (F.col("id") + 1).cast("int")).alias("feature"),
        F.lit("dense").alias("kind"),
        F.lit(None).cast("int").alias("vocabulary_size"),
        F.lit(1).cast("int").alias("width"),
    )
    return dense.unionByName(sparse)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five impressions by row id."""
    return P.preview(impressions(spark, data_dir))


def key_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and distinct profile of the catalog's key fields."""
    return P.key_feature_profile(impressions(spark, data_dir), read_table(spark, data_dir, "field_catalog"))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of all fields per split, also written as dense and sparse CSV reports."""
    report = P.profile_report(impressions(spark, data_dir)).checkpoint()
    out = work_dir(spark, "profile_report")
    dense_cols = ["split", "feature", "rows", "missing_count", "missing_pct", "mean", "median", "max"]
    sparse_cols = ["split", "feature", "rows", "missing_count", "missing_pct", "distinct_count"]
    write_profile(report.where(F.col("kind") == "dense").select(*dense_cols), f"{out}/dense")
    write_profile(report.where(F.col("kind") == "sparse").select(*sparse_cols), f"{out}/sparse")
    return report


def approx_distinct_values(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per (split, sparse field)."""
    long = to_long(impressions(spark, data_dir), ["split"], SPARSE)
    return long.groupBy("split", "feature").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))


def approx_quantile_edges(spark: SparkSession, data_dir: str, n_bins: int = 16, accuracy: int = 10000) -> DataFrame:
    """Sketch-based equal-frequency edges; first and last are the exact extremes."""
    long = to_long(_train(spark, data_dir), [], DENSE, fill_clip)
    probs = [k / n_bins for k in range(n_bins + 1)]
    q = approx_quantiles(long, ["feature"], "value", probs, accuracy)
    ext = long.groupBy("feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    j = q.join(ext, "feature")
    inner = F.slice("quantiles", 2, n_bins - 1)
    edges = F.concat(F.array(F.col("_lo")), inner, F.array(F.col("_hi")))
    return j.select("feature", edges.alias("edges"))


def approx_dense_median(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based median of each dense field on train rows, negatives included."""
    long = to_long(_train(spark, data_dir), [], DENSE, coerce_numeric)
    q = approx_quantiles(long, ["feature"], "value", [0.5], accuracy)
    names = long.select("feature").distinct()
    return names.join(q, "feature", "left").select("feature", F.col("quantiles")[0].alias("approx_median"))


# DuckDB SQL over the tables as views, stating what the profiling jobs return.


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


DATASET_SHAPE_SQL = "SELECT split, count(*) AS rows, 40 AS columns FROM impressions GROUP BY split"

CLICK_RATE_SQL = """
SELECT split, sum(coalesce(label, 0)) AS clicks, count(*) AS rows,
       sum(coalesce(label, 0)) / count(*) AS ctr
FROM impressions GROUP BY split
"""

DENSE_PROFILE_SQL = _union([
    f"""SELECT '{c}' AS feature, round_even(avg(v), 2) AS mean, round_even(median(v), 2) AS median,
       max(v) AS max, count(*) - count(v) AS missing_count,
       round_even(100.0 * (count(*) - count(v)) / count(*), 2) AS missing_pct
FROM (SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM impressions WHERE split = 'train')"""
    for c in DENSE
])

SPARSE_PROFILE_SQL = _union([
    f"""SELECT '{c}' AS feature, count(DISTINCT {c}) AS unique_count, count(*) - count({c}) AS missing_count,
       round_even(100.0 * (count(*) - count({c})) / count(*), 2) AS missing_pct,
       round_even(count(DISTINCT {c}) / count(*), 6) AS sparsity_ratio
FROM impressions WHERE split = 'train'"""
    for c in SPARSE
])

VALUE_COUNTS_SQL = _union([
    f"SELECT '{c}' AS feature, {c} AS value, count(*) AS n FROM impressions "
    f"WHERE split = 'train' AND {c} IS NOT NULL GROUP BY {c}"
    for c in SPARSE
])

TARGET_STATS_SQL = "WITH t AS (SELECT * FROM impressions WHERE split = 'train'), " \
    "g AS (SELECT avg(coalesce(label, 0)) AS prior FROM t)\n" + _union([
        f"SELECT '{c}' AS feature, {c} AS value, count(*) AS n, sum(coalesce(label, 0)) AS clicks, "
        f"sum(coalesce(label, 0)) / count(*) AS mean, any_value(g.prior) AS prior FROM t, g GROUP BY {c}"
        for c in SPARSE
    ])

PREVIEW_SQL = "SELECT * FROM impressions ORDER BY imp_id LIMIT 5"

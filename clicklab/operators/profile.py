"""Profiles of the click log: shapes, click rates, dense and sparse field statistics.

Every profile unpivots the fields into a long (feature, value) table, so one
partial-then-final aggregation serves all fields at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.fields import DENSE, LOG_FIELDS, SPARSE
from clicklab.functions import clean_label, coerce_numeric
from clicklab.operators.quantiles import exact_median
from clicklab.operators.reshape import to_long

# Tokens that stand for a missing sparse value in raw logs.
SENTINEL_TOKENS = ["", "\\N", "-1"]


def _pct(part, whole, places: int = 2):
    return F.bround(F.lit(100.0) * part / whole, places)


def _field_order(fields: Sequence[str]):
    return F.array_position(F.array(*[F.lit(f) for f in fields]), F.col("feature"))


def dataset_shape(df: DataFrame) -> DataFrame:
    """Rows per split; columns counts the label and the 39 fields."""
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.lit(len(LOG_FIELDS)).cast("int").alias("columns")
    )


def click_rate(df: DataFrame) -> DataFrame:
    """Clicks, rows and click-through rate per split; a null label is no click."""
    y = clean_label("label")
    return (
        df.groupBy("split")
        .agg(F.sum(y).cast("long").alias("clicks"), F.count(F.lit(1)).alias("rows"))
        .select("split", "clicks", "rows", (F.col("clicks") / F.col("rows")).alias("ctr"))
    )


def dense_long(df: DataFrame, ids: Sequence[str] = (), fields: Sequence[str] = DENSE) -> DataFrame:
    """(ids..., feature, value) of the dense fields, NaN as null."""
    return to_long(df, ids, fields, coerce_numeric)


def sparse_long(df: DataFrame, ids: Sequence[str] = (), fields: Sequence[str] = SPARSE) -> DataFrame:
    return to_long(df, ids, fields)


def value_counts(df: DataFrame, fields: Sequence[str] = SPARSE) -> DataFrame:
    """(feature, value, n) for every non-null value of every field."""
    long = sparse_long(df, (), fields)
    return long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def dense_stats(df: DataFrame, by: Sequence[str] = (), fields: Sequence[str] = DENSE) -> DataFrame:
    """Mean, exact median, max, null count and rows per (by..., feature), unrounded."""
    by = list(by)
    long = dense_long(df, by, fields)
    stats = long.groupBy(*by, "feature").agg(
        F.avg("value").alias("mean"),
        F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).alias("missing_count"),
        F.count(F.lit(1)).alias("rows"),
    )
    med = exact_median(long, [*by, "feature"], "value")
    return stats.join(med, [*by, "feature"], "left")


def sparse_stats(df: DataFrame, by: Sequence[str] = (), fields: Sequence[str] = SPARSE) -> DataFrame:
    """Distinct non-null values, null count, sentinel count and rows per (by..., feature)."""
    by = list(by)
    long = sparse_long(df, by, fields)
    per_value = long.groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy(*by, "feature").agg(
        F.count("value").alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing_count"),
        F.coalesce(F.sum(F.when(F.col("value").isin(SENTINEL_TOKENS), F.col("n"))), F.lit(0)).alias("sentinel_count"),
        F.sum("n").alias("rows"),
    )


def dense_profile(df: DataFrame) -> DataFrame:
    """Train-row profile of each dense field, with rounding of the reports."""
    s = dense_stats(df.where(F.col("split") == "train"))
    return s.select(
        "feature",
        F.bround("mean", 2).alias("mean"),
        F.bround("median", 2).alias("median"),
        "max",
        "missing_count",
        _pct(F.col("missing_count"), F.col("rows")).alias("missing_pct"),
    ).orderBy(_field_order(DENSE))


def sparse_profile(df: DataFrame) -> DataFrame:
    """Train-row profile of each sparse field: distinct, nulls and the distinct ratio."""
    s = sparse_stats(df.where(F.col("split") == "train"))
    return s.select(
        "feature",
        F.col("distinct_count").alias("unique_count"),
        "missing_count",
        _pct(F.col("missing_count"), F.col("rows")).alias("missing_pct"),
        F.bround(F.col("distinct_count") / F.col("rows"), 6).alias("sparsity_ratio"),
    ).orderBy(_field_order(SPARSE))


def profile_report(df: DataFrame) -> DataFrame:
    """One row per (split, feature) for all 39 fields, dense and sparse."""
    d = dense_stats(df, ["split"]).select(
        "split",
        "feature",
        F.lit("dense").alias("kind"),
        "rows",
        "missing_count",
        _pct(F.col("missing_count"), F.col("rows")).alias("missing_pct"),
        F.lit(None).cast("long").alias("distinct_count"),
        F.bround("mean", 2).alias("mean"),
        F.bround("median", 2).alias("median"),
        F.col("max"),
    )
    s = sparse_stats(df, ["split"]).select(
        "split",
        "feature",
        F.lit("sparse").alias("kind"),
        "rows",
        "missing_count",
        _pct(F.col("missing_count"), F.col("rows")).alias("missing_pct"),
        "distinct_count",
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("median"),
        F.lit(None).cast("double").alias("max"),
    )
    return d.unionByName(s)


def dense_compare(df: DataFrame) -> DataFrame:
    """Train beside test: share of negatives; mean and median of values at least 0."""
    long = dense_long(df, ["split"])
    nonneg = long.where(F.col("value") >= 0)
    rates = long.groupBy("split", "feature").agg(
        (F.count_if(F.col("value") < 0) / F.count(F.lit(1))).alias("negative_rate")
    )
    means = nonneg.groupBy("split", "feature").agg(F.avg("value").alias("mean"))
    med = exact_median(nonneg, ["split", "feature"], "value")
    per_split = rates.join(means, ["split", "feature"], "left").join(med, ["split", "feature"], "left")
    return _side_by_side(per_split, ["negative_rate", "mean", "median"], DENSE)


def sparse_compare(df: DataFrame) -> DataFrame:
    """Train beside test: distinct values, share of sentinel tokens, share of nulls."""
    s = sparse_stats(df, ["split"]).select(
        "split",
        "feature",
        F.col("distinct_count").alias("distinct"),
        (F.col("sentinel_count") / F.col("rows")).alias("sentinel_rate"),
        (F.col("missing_count") / F.col("rows")).alias("null_rate"),
    )
    return _side_by_side(s, ["distinct", "sentinel_rate", "null_rate"], SPARSE)


def _side_by_side(per_split: DataFrame, metrics: Sequence[str], fields: Sequence[str]) -> DataFrame:
    aggs = [
        F.first(F.when(F.col("split") == s, F.col(m)), ignorenulls=True).alias(f"{s}_{m}")
        for m in metrics
        for s in ("train", "test")
    ]
    return per_split.groupBy("feature").agg(*aggs).orderBy(_field_order(fields))


def key_feature_profile(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Nulls and distinct values of the fields the catalog marks as key fields.

    The catalog names at most one row per column of the table, so its key
    fields are read on the driver to choose which columns to scan.
    """
    keys = catalog.where(F.col("is_key") & F.col("kind").isin("dense", "sparse")).select("field", "kind").collect()
    dense = [r.field for r in keys if r.kind == "dense"]
    sparse = [r.field for r in keys if r.kind == "sparse"]
    train = df.where(F.col("split") == "train")
    parts = []
    if dense:
        long = dense_long(train, (), dense)
        parts.append(_null_distinct(long, "dense"))
    if sparse:
        long = sparse_long(train, (), sparse)
        parts.append(_null_distinct(long, "sparse"))
    if not parts:
        return catalog.limit(0).select(
            F.col("field").alias("feature"), "kind",
            F.lit(0).cast("long").alias("missing_count"), F.lit(0.0).alias("missing_pct"),
            F.lit(0).cast("long").alias("distinct_count"),
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _null_distinct(long: DataFrame, kind: str) -> DataFrame:
    per_value = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("feature").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing_count"),
        F.sum("n").alias("rows"),
        F.count("value").alias("distinct_count"),
    ).select(
        "feature",
        F.lit(kind).alias("kind"),
        F.col("missing_count").cast("long").alias("missing_count"),
        _pct(F.col("missing_count"), F.col("rows")).alias("missing_pct"),
        "distinct_count",
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest row ids (a distributed top-n)."""
    return df.orderBy("imp_id").limit(n)


def feasible_folds(df: DataFrame, max_folds: int = 5) -> DataFrame:
    """Largest usable stratified fold count for the train labels, with class counts."""
    y = clean_label("label")
    train = df.where(F.col("split") == "train")
    counts = train.agg(
        F.count_if(y == 0).alias("n0"),
        F.count_if(y == 1).alias("n1"),
    )
    smaller = F.least("n0", "n1")
    folds = F.when(smaller >= 2, F.least(smaller, F.lit(max_folds))).cast("int")
    return counts.select(folds.alias("folds"), "n0", "n1")

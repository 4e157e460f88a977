"""Row-wise cleaning jobs: typed dense values, missing flags, filled tokens, clean labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab.fields import DENSE, SPARSE
from clicklab.functions import clean_label as _clean_label
from clicklab.functions import coerce_numeric as _coerce
from clicklab.functions import fill_category as _fill
from clicklab.functions import log_compress, missing_flag
from clicklab.sources.tables import impressions


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense fields as clean doubles: NaN becomes null."""
    df = impressions(spark, data_dir)
    return df.select("imp_id", *[_coerce(c).alias(c) for c in DENSE])


def missing_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """'<field>_miss' = 1 when a dense value is null, NaN or negative."""
    df = impressions(spark, data_dir)
    return df.select("imp_id", *[missing_flag(c).alias(f"{c}_miss") for c in DENSE])


def fill_clip_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + x) of dense fields with null, NaN and negatives as 0."""
    df = impressions(spark, data_dir)
    return df.select("imp_id", *[log_compress(c).alias(c) for c in DENSE])


def fill_category(spark: SparkSession, data_dir: str, token: str = "unk") -> DataFrame:
    """Sparse fields with null replaced by ``token``."""
    df = impressions(spark, data_dir)
    return df.select("imp_id", *[_fill(c, token).alias(c) for c in SPARSE])


def clean_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label as 0/1, null as 0."""
    df = impressions(spark, data_dir)
    return df.select("imp_id", "split", _clean_label("label").alias("label"))


# DuckDB SQL over the tables as views, stating what the cleaning jobs return.

COERCE_NUMERIC_SQL = "SELECT imp_id, " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in DENSE
) + " FROM impressions"

MISSING_INDICATOR_SQL = "SELECT imp_id, " + ", ".join(
    f"CAST(CASE WHEN {c} IS NULL OR isnan({c}) OR {c} < 0 THEN 1 ELSE 0 END AS INTEGER) AS {c}_miss" for c in DENSE
) + " FROM impressions"

FILL_CLIP_LOG_SQL = "SELECT imp_id, " + ", ".join(
    f"ln(1 + CASE WHEN {c} IS NULL OR isnan({c}) OR {c} < 0 THEN 0 ELSE {c} END) AS {c}" for c in DENSE
) + " FROM impressions"

CLEAN_LABEL_SQL = "SELECT imp_id, split, CAST(coalesce(label, 0) AS INTEGER) AS label FROM impressions"

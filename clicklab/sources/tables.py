"""Read the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``{data_dir}/{name}.parquet`` as a DataFrame (a lazy, pruned scan)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions")

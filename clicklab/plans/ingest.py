"""Batch ingest of the raw click log into typed impressions and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklab.session import work_dir
from clicklab.sources import click_log as L
from clicklab.sources.tables import read_table


def ingest_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Parse first deliveries; write ``typed`` and ``quarantine`` tables under ``out_dir``."""
    parsed = L.parse_lines(L.first_delivery(lines)).checkpoint()
    typed_path, quarantine_path = f"{out_dir}/typed", f"{out_dir}/quarantine"
    L.with_row_ids(L.typed_rows(parsed)).write.mode("errorifexists").parquet(typed_path)
    L.rejected_rows(parsed).write.mode("errorifexists").parquet(quarantine_path)
    return typed_path, quarantine_path


def ingest_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed impressions from the raw log, written as a table and read back."""
    typed, _ = ingest_lines(spark, read_table(spark, data_dir, "log_lines"), work_dir(spark, "ingest"))
    return spark.read.parquet(typed)


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that cannot become impressions, with the reason, written as a table."""
    _, quarantine = ingest_lines(spark, read_table(spark, data_dir, "log_lines"), work_dir(spark, "ingest"))
    return spark.read.parquet(quarantine)

"""Profile reports as CSV files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_profile(df: DataFrame, path: str) -> None:
    """Write a small profile table as one CSV file with a header row."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)

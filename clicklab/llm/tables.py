"""Small helpers over tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from clicklab.session import checkpoint_root

#: A side of a join is broadcast up to this many narrow rows.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, stored and counted, with a broadcast hint if it has at most ``most`` rows."""
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= most else df


def numbered(df: DataFrame, keys: list[str], order: list[str | Column], name: str, chunk_rows: int = 500_000) -> DataFrame:
    """``df`` with a long column ``name`` that numbers the rows of each key from 0 without gaps.

    Each key is dealt into chunks by a hash of ``order``; rows are numbered
    within their chunk and moved up by the size of the chunks before it, so
    that a key with most of all rows is still many tasks' work. ``df`` is read
    twice and should be stored.
    """
    chunks = 1 + df.count() // chunk_rows
    df = df.withColumn("__chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*keys, "__chunk").agg(F.count("*").alias("__n"))
    starts = starts.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    own = Window.partitionBy(*keys, "__chunk").orderBy(*order)
    placed = df.withColumn("__row", F.row_number().over(own)).join(starts, [*keys, "__chunk"])
    return placed.withColumn(name, F.col("__before") + F.col("__row") - 1).drop("__chunk", "__row", "__before")

"""Blocks of documents by id range, small enough for one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_bytes(docs: DataFrame, text_col: str = "text") -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def by_id_range(docs: DataFrame, id_col: str, count: int, spare: Column) -> DataFrame:
    """``docs`` with an int column ``block`` that rises with the id.

    Limits come from approximate quantiles, so blocks hold about equally many
    rows. Rows without an id get a negative block, spread by ``spare``.
    """
    share = [i / count for i in range(1, count)]
    limits = sorted(set(docs.approxQuantile(id_col, share, 0.25 / count))) if share else []
    if limits:
        placed = docs.withColumn("__id", F.coalesce(F.col(id_col).cast("double"), F.lit(0.0)))
        placed = Bucketizer(splits=[float("-inf"), *limits, float("inf")], inputCol="__id", outputCol="__block").transform(placed)
    else:
        placed = docs.withColumns({"__id": F.lit(0), "__block": F.lit(0)})
    none = -1 - F.pmod(F.xxhash64(spare), F.lit(count))
    return placed.withColumn("block", F.when(F.col(id_col).isNull(), none).otherwise(F.col("__block")).cast("int")).drop("__id", "__block")

"""Long and wide forms: one aggregation serves every field of the wide table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklab.session import checkpoint_root

#: Lookup tables of up to this many narrow rows are broadcast.
BROADCAST_ROWS = 1_000_000


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    fields: Sequence[str],
    transform=None,
    feature: str = "feature",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``fields`` into (ids..., feature, value); ``transform`` maps each column first."""
    cols = [(transform(F.col(f)) if transform else F.col(f)).alias(f) for f in fields]
    return df.select(*ids, *cols).unpivot(list(ids), list(fields), feature, value)


def small_table(table: DataFrame) -> DataFrame:
    """``table``, stored, with a broadcast hint if it has at most ``BROADCAST_ROWS`` rows.

    Cells that are joined with a broadcast table stay where they are.
    """
    checkpoint_root(table.sparkSession)
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def to_wide(
    df: DataFrame,
    ids: Sequence[str],
    fields: Sequence[str],
    value: str | Column,
    feature: str = "feature",
    suffix: str = "",
) -> DataFrame:
    """Pivot (ids..., feature, value) back to one column per field, in ``fields`` order.

    Cells are dealt by row as (ids, field number, value) and put together where
    they arrive. A plain pivot would first make a row as wide as the table of
    each cell and shuffle those.
    """
    v = F.col(value) if isinstance(value, str) else value
    place = F.array_position(F.array(*[F.lit(f) for f in fields]), F.col(feature)).cast("byte")
    cells = df.select(*ids, place.alias("_place"), v.alias("_cell")).repartition(*ids)
    return cells.groupBy(*ids).agg(*[F.max(F.when(F.col("_place") == k, F.col("_cell"))).alias(f + suffix) for k, f in enumerate(fields, 1)])

"""Dense-field encoders: min-max scaling, equal-frequency bins and one-hot slots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklab.fields import DENSE
from clicklab.functions import fill_clip, log_compress
from clicklab.operators.quantiles import exact_quantiles
from clicklab.operators.reshape import to_long

EDGE_TOLERANCE = 1e-8


def minmax_params(fit: DataFrame, fields: Sequence[str] = DENSE, transform=log_compress) -> dict[str, tuple]:
    """Fitted (min, max) of each transformed field: one aggregation, 2 numbers per field."""
    row = fit.agg(
        *[F.min(transform(f)).alias(f"{f}__min") for f in fields],
        *[F.max(transform(f)).alias(f"{f}__max") for f in fields],
    ).first()
    return {f: (row[f"{f}__min"], row[f"{f}__max"]) for f in fields}


def minmax_column(x: Column, lo, hi) -> Column:
    """(x - lo) / (hi - lo); a zero or unknown range gives 0. Nothing is clipped."""
    if lo is None or hi is None or hi - lo == 0:
        return F.lit(0.0)
    return (x - F.lit(float(lo))) / F.lit(float(hi - lo))


def minmax_scale(
    df: DataFrame, fit: DataFrame, fields: Sequence[str] = DENSE, transform=log_compress, keep: Sequence[str] = ("imp_id",)
) -> DataFrame:
    """Scale each transformed field to the range seen in ``fit``."""
    params = minmax_params(fit, fields, transform)
    cols = [minmax_column(transform(f), *params[f]).alias(f) for f in fields]
    return df.select(*keep, *cols)


def dedupe_edges(edges: Column, tol: float = EDGE_TOLERANCE) -> Column:
    """Drop each edge within ``tol`` of the last kept edge (edges ascending)."""
    empty = F.array().cast("array<double>")
    return F.aggregate(
        edges,
        empty,
        lambda acc, x: F.when(
            (F.size(acc) == 0) | (x - F.element_at(acc, -1) > F.lit(tol)), F.concat(acc, F.array(x))
        ).otherwise(acc),
    )


def quantile_edges(
    train: DataFrame, fields: Sequence[str] = DENSE, n_bins: int = 16, transform=fill_clip
) -> DataFrame:
    """(feature, edges): quantiles at k/B, k = 0..B, linearly interpolated, repeats dropped."""
    long = to_long(train, [], fields, transform)
    probs = [k / n_bins for k in range(n_bins + 1)]
    q = exact_quantiles(long, ["feature"], "value", probs)
    raw = q.groupBy("feature").agg(F.sort_array(F.collect_list(F.struct("q_index", "quantile"))).alias("_qs"))
    return raw.select("feature", dedupe_edges(F.transform("_qs", lambda s: s["quantile"])).alias("edges"))


def collect_edges(edges: DataFrame) -> dict[str, list[float]]:
    """Edges per field on the driver: at most B + 1 numbers per field."""
    return {r.feature: list(r.edges) for r in edges.collect()}


def bin_column(x: Column, edges: Sequence[float]) -> Column:
    """Number of interior edges (all but first and last) at most ``x``."""
    interior = list(edges[1:-1])
    if not interior:
        return F.lit(0)
    total = None
    for e in interior:
        term = F.when(x >= F.lit(float(e)), 1).otherwise(0)
        total = term if total is None else total + term
    return total.cast("int")


def quantile_bin(
    df: DataFrame,
    edges: dict[str, list[float]],
    fields: Sequence[str] = DENSE,
    transform=fill_clip,
    keep: Sequence[str] = ("imp_id",),
    suffix: str = "_bin",
) -> DataFrame:
    cols = [bin_column(transform(f), edges.get(f, [])).alias(f + suffix) for f in fields]
    return df.select(*keep, *cols)


def slot_table(train_codes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """(feature, code, slot): one slot per (field, code) seen in train.

    Fields are numbered in the given order and codes ascending within a
    field. Codes are top-K ranks or bin numbers, so a field holds at most
    K + 1 codes and the table stays small enough to broadcast.
    """
    long = to_long(train_codes, [], fields).select("feature", F.col("value").cast("int").alias("code"))
    distinct = long.where(F.col("code").isNotNull()).distinct()
    local = distinct.withColumn("_local", F.row_number().over(Window.partitionBy("feature").orderBy("code")) - 1)
    order = F.array_position(F.array(*[F.lit(f) for f in fields]), F.col("feature"))
    sizes = local.groupBy("feature").agg(F.count(F.lit(1)).alias("_size")).withColumn("_order", order)
    ahead = Window.orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("feature", F.coalesce(F.sum("_size").over(ahead), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "feature").select(
        "feature", "code", (F.col("_offset") + F.col("_local")).cast("int").alias("slot")
    )


def attach_slots(df: DataFrame, slots: DataFrame, fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Add ``slots``: ascending slot numbers set for each row; unseen codes set none.

    One broadcast lookup per field, so rows are never shuffled. Slots grow
    with the field order, so the array is ascending by construction.
    """
    out = df
    for f in fields:
        s = F.broadcast(slots.where(F.col("feature") == f).select(F.col("code").alias(f"_sc_{f}"), F.col("slot").alias(f"_sl_{f}")))
        out = out.join(s, out[f] == F.col(f"_sc_{f}"), "left")
    arr = F.filter(F.array(*[F.col(f"_sl_{f}") for f in fields]), lambda x: x.isNotNull())
    return out.select(*keep, arr.alias("slots"))

"""Global running sums and ranks without a single-partition window.

A window ordered over a whole table (or partitioned by a two-valued label)
runs in one or two tasks. ``running_sum`` instead splits the order into
buckets that respect it, totals each bucket (a small table), accumulates
those totals, and adds a window inside each bucket. Rows of one bucket share
a task, so the bucket function decides the balance: the helpers below give
hash, score and value buckets whose count is bounded and whose size shrinks
as the data grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_rs_bucket"
_W = "_rs_weight"
_OFF = "_rs_offset"


def hash_bucket(hex_col: str | Column, digits: int = 4) -> Column:
    """Bucket of an md5 hex string by its first ``digits`` characters."""
    c = F.col(hex_col) if isinstance(hex_col, str) else hex_col
    return F.substring(c, 1, digits)


def score_bucket(p: str | Column, n_buckets: int = 65536) -> Column:
    """Bucket of a probability in [0, 1]; higher scores get higher buckets."""
    c = F.col(p) if isinstance(p, str) else p
    return F.least(F.greatest(F.floor(c * n_buckets), F.lit(0)), F.lit(n_buckets - 1)).cast("int")


def value_bucket(v: str | Column, per_unit: int = 64) -> Column:
    """Order-preserving bucket of any finite double: sign times a log scale.

    Whole-number counts from 0 to 10^12 fall into fewer than 3,600 buckets on
    each side of zero, each holding a thin slice of the values.
    """
    c = F.col(v) if isinstance(v, str) else v
    mag = F.floor(F.log1p(F.least(F.abs(c), F.lit(1e300))) * per_unit)
    return (F.signum(c) * mag).cast("long")


def running_sum(
    df: DataFrame,
    by: Sequence[str],
    bucket: Column,
    order: Sequence[str | Column],
    weight: Column | None = None,
    out: str = "before",
    inclusive: bool = False,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over rows ordered before each row.

    Rows are grouped by ``by`` and ordered by ``order``; ``bucket`` must be
    monotone in that order (equal keys in one bucket). With ``inclusive`` the
    row's own weight is counted too. ``weight`` defaults to 1, so the result
    is a 0-based rank when ``order`` is unique.
    """
    by = list(by)
    d = df.withColumn(_B, bucket).withColumn(_W, weight if weight is not None else F.lit(1).cast("long"))
    totals = d.groupBy(*by, _B).agg(F.sum(_W).alias("_rs_total"))
    ahead = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, _B, F.coalesce(F.sum("_rs_total").over(ahead), F.lit(0)).alias(_OFF))
    d = d.join(offsets, [*by, _B], "inner")
    end = 0 if inclusive else -1
    inner = Window.partitionBy(*by, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    within = F.coalesce(F.sum(_W).over(inner), F.lit(0))
    return d.withColumn(out, F.col(_OFF) + within).drop(_B, _W, _OFF)


def global_rank(
    df: DataFrame,
    by: Sequence[str],
    hex_key: str | Column,
    tie_breaker: str,
    out: str = "rank",
    digits: int = 4,
) -> DataFrame:
    """1-based rank of each row within ``by`` in the order (hex_key, tie_breaker).

    ``hex_key`` is a hex string such as ``order_hash``; its leading digits
    bucket the order, so the work spreads over up to 16^digits tasks.
    """
    key = F.col(hex_key) if isinstance(hex_key, str) else hex_key
    d = df.withColumn("_rank_key", key)
    ranked = running_sum(d, by, hash_bucket("_rank_key", digits), ["_rank_key", tie_breaker], out=out)
    return ranked.withColumn(out, (F.col(out) + 1).cast("long")).drop("_rank_key")

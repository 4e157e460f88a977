"""Exact and approximate quantiles per group, computed without gathering a group.

Exact quantiles first count each distinct value (a map-side combined
aggregation), then find the values at the wanted ranks with a bucketed
running sum over the distinct values. Only the small table of wanted ranks
(groups x quantiles) is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.operators.ordering import running_sum, value_bucket


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
) -> DataFrame:
    """Quantiles of ``value`` per ``by`` group with linear interpolation.

    The quantile at q sits at 0-based position q * (n - 1) among the n sorted
    non-null values, interpolating between its neighbours; so q = 0.5 is the
    median (the mean of the two middle values for an even count). Returns
    (by..., q_index, q, quantile) for groups that have values. ``by`` must have
    a bounded number of groups (such as fields), since the wanted ranks are
    broadcast.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt"))
    sizes = counts.groupBy(*by).agg(F.sum("_cnt").alias("_n"))
    ranked = running_sum(counts, by, value_bucket(value), [value], weight=F.col("_cnt"), out="_before")

    pos = F.col("q") * (F.col("_n") - 1)
    targets = (
        sizes.select(*by, "_n", F.posexplode(F.array(*[F.lit(float(q)) for q in probs])).alias("q_index", "q"))
        .withColumn("_pos", pos)
        .withColumn("_lo", F.floor("_pos"))
        .withColumn("_frac", F.col("_pos") - F.col("_lo"))
        .withColumn("_hi", F.ceil("_pos"))
        .select(*by, "q_index", "q", "_frac", F.explode(F.array(
            F.struct(F.lit("lo").alias("role"), F.col("_lo").alias("_r")),
            F.struct(F.lit("hi").alias("role"), F.col("_hi").alias("_r")),
        )).alias("_t"))
        .select(*by, "q_index", "q", "_frac", "_t.role", "_t._r")
    )
    t = F.broadcast(targets).alias("t")
    r = ranked.alias("r")
    cond = [F.col(f"r.{b}").eqNullSafe(F.col(f"t.{b}")) for b in by]
    cond += [F.col("r._before") <= F.col("t._r"), F.col("t._r") < F.col("r._before") + F.col("r._cnt")]
    hits = r.join(t, cond, "inner").select(
        *[F.col(f"t.{b}").alias(b) for b in by], "t.q_index", "t.q", "t._frac", "t.role", F.col(f"r.{value}").alias("_v")
    )
    picked = hits.groupBy(*by, "q_index", "q").agg(
        F.max(F.when(F.col("role") == "lo", F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("role") == "hi", F.col("_v"))).alias("_vhi"),
        F.first("_frac").alias("_frac"),
    )
    quantile = F.when(F.col("_frac") == 0, F.col("_vlo")).otherwise(
        F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))
    )
    return picked.select(*by, "q_index", "q", quantile.alias("quantile"))


def exact_median(df: DataFrame, by: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group: (by..., out)."""
    q = exact_quantiles(df, by, value, [0.5])
    return q.select(*by, F.col("quantile").alias(out))


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per group from a bounded-memory sketch.

    Spark's ``percentile_approx`` keeps a summary of at most about
    ``accuracy`` entries per group and merges partial summaries, so the rank
    error is at most n / accuracy. Returns (by..., quantiles array).
    """
    return df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.percentile_approx(value, [float(q) for q in probs], accuracy).alias("quantiles")
    )

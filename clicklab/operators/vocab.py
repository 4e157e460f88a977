"""Vocabulary encoders for sparse fields: top-K ranks, rare collapsing, sorted codes.

Each encoder is fitted on train rows into a state table keyed by
(feature, value) and applied by joining that table. A top-K vocabulary has
at most fields x K rows, so it is broadcast; the uncapped tables (rare
values, sorted codes) are joined in long form: kept values by broadcast while
they are few, all else with one shuffle, where adaptive execution splits hot keys such as a null
token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklab.fields import SPARSE
from clicklab.functions import fill_category
from clicklab.operators.ordering import running_sum
from clicklab.operators.reshape import small_table, to_long, to_wide

UNKNOWN_CLASS = "__UNK__"
RARE_TOKEN = "Rare"


def _filled_long(df: DataFrame, ids: Sequence[str], fields: Sequence[str], token: str) -> DataFrame:
    return to_long(df, ids, fields, lambda c: fill_category(c, token))


def top_k_vocab(train: DataFrame, fields: Sequence[str] = SPARSE, k: int = 20000, token: str = "unk") -> DataFrame:
    """(feature, value, rank, n): each field's K most frequent values, ranked from 1.

    Nulls count as ``token``. Ties in count break by value in byte order.
    The window limit is computed per partition before the shuffle (Spark's
    window group limit), so no task ever holds all values of a field.
    """
    spark = train.sparkSession
    current = int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if current < k:
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(k))
    counts = _filled_long(train, (), fields, token).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feature").orderBy(F.desc("n"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("feature", "value", F.col("rank").cast("int").alias("rank"), "n")


def top_k_encode(
    df: DataFrame, vocab: DataFrame, fields: Sequence[str] = SPARSE, token: str = "unk", keep: Sequence[str] | None = None
) -> DataFrame:
    """Replace each field by its vocabulary rank, 0 when it is not in the vocabulary.

    The vocabulary is bounded by fields x K rows, so each field's slice is
    broadcast and the encoding runs map-side with no shuffle of ``df``. The
    vocabulary is computed once and kept (it feeds one broadcast per field).
    """
    vocab = vocab.checkpoint()
    out = df
    for f in fields:
        v = F.broadcast(
            vocab.where(F.col("feature") == f).select(F.col("value").alias(f"_tk_v_{f}"), F.col("rank").alias(f"_tk_r_{f}"))
        )
        out = out.join(v, fill_category(out[f], token) == F.col(f"_tk_v_{f}"), "left")
    cols = [F.coalesce(F.col(f"_tk_r_{f}"), F.lit(0)).cast("int").alias(f) for f in fields]
    keep = [c for c in (keep if keep is not None else df.columns) if c not in fields]
    return out.select(*keep, *cols)


def collapse_rare_state(train: DataFrame, fields: Sequence[str] = SPARSE, min_count: int = 5, token: str = "-1") -> DataFrame:
    """(feature, value) of the values kept: seen in at least ``min_count`` train rows."""
    counts = _filled_long(train, (), fields, token).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count).select("feature", "value")


def collapse_rare(
    df: DataFrame,
    train: DataFrame,
    fields: Sequence[str] = SPARSE,
    min_count: int = 5,
    token: str = "-1",
    id_col: str = "imp_id",
) -> DataFrame:
    """Values seen fewer than ``min_count`` times in train, or never, become 'Rare'."""
    kept = collapse_rare_state(train, fields, min_count, token).withColumn("_kept", F.lit(True))
    long = _filled_long(df, [id_col], fields, token)
    joined = long.join(small_table(kept), ["feature", "value"], "left")
    value = F.when(F.col("_kept"), F.col("value")).otherwise(F.lit(RARE_TOKEN))
    return to_wide(joined, [id_col], fields, value)


def sorted_classes(train_long: DataFrame, extra: str | None = UNKNOWN_CLASS) -> DataFrame:
    """(feature, value, code): distinct train values, plus ``extra``, coded by byte order from 0."""
    classes = train_long.select("feature", "value").distinct()
    if extra is not None:
        classes = classes.unionByName(classes.select("feature").distinct().withColumn("value", F.lit(extra))).distinct()
    bucket = F.substring(F.col("value"), 1, 2)
    coded = running_sum(classes, ["feature"], bucket, ["value"], out="code")
    return coded.select("feature", "value", F.col("code").cast("int").alias("code"))


def label_encode_vocab(train: DataFrame, fields: Sequence[str] = SPARSE, token: str = "-1") -> DataFrame:
    """(feature, size, unk_code): class count including the unknown class and its code."""
    long = _filled_long(train, (), fields, token)
    distinct = long.select("feature", "value").distinct()
    has_unknown = F.max(F.when(F.col("value") == UNKNOWN_CLASS, 1).otherwise(0))
    return distinct.groupBy("feature").agg(
        (F.count(F.lit(1)) + 1 - has_unknown).cast("int").alias("size"),
        F.count_if(F.col("value") < F.lit(UNKNOWN_CLASS)).cast("int").alias("unk_code"),
    )


def encode_with_classes(
    long: DataFrame, classes: DataFrame, id_col: str, fields: Sequence[str], unknown: str | None = UNKNOWN_CLASS
) -> DataFrame:
    """Join long rows to their class codes; unseen values get the unknown class's code."""
    joined = long.join(classes, ["feature", "value"], "left")
    if unknown is not None:
        unk = F.broadcast(classes.where(F.col("value") == unknown).select("feature", F.col("code").alias("_unk")))
        joined = joined.join(unk, ["feature"], "left")
        code = F.coalesce(F.col("code"), F.col("_unk"))
    else:
        code = F.col("code")
    return to_wide(joined, [id_col], fields, code)


def label_encode(
    df: DataFrame, train: DataFrame, fields: Sequence[str] = SPARSE, token: str = "-1", id_col: str = "imp_id"
) -> DataFrame:
    """Sorted 0-based codes of train values with a reserved code for unseen values."""
    classes = sorted_classes(_filled_long(train, (), fields, token))
    return encode_with_classes(_filled_long(df, [id_col], fields, token), classes, id_col, fields)


class UnknownCategoryError(ValueError):
    """A value to encode is not among the classes learned from train."""

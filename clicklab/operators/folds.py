"""Reproducible samples, holdouts and stratified folds.

Random order is the md5 hash of the seed and the row id, so it never
depends on partitioning. Ranks in that order come from a bucketed running
count (see ``ordering``), never from a window over the whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.functions import clean_label, order_hash
from clicklab.operators.ordering import global_rank


def class_counts(train: DataFrame, label: str = "label") -> tuple[int, int]:
    y = clean_label(label)
    row = train.agg(F.count_if(y == 0).alias("n0"), F.count_if(y == 1).alias("n1")).first()
    return int(row.n0), int(row.n1)


def feasible_fold_count(n0: int, n1: int, max_folds: int = 5) -> int | None:
    """min(max_folds, smaller class); None for one class or a class of one row."""
    smaller = min(n0, n1)
    return min(max_folds, smaller) if smaller >= 2 else None


def sample_rows(train: DataFrame, n: int = 500_000, seed: int = 2026, id_col: str = "imp_id") -> DataFrame:
    """Exactly min(n, N) rows without replacement: the n smallest hashes of (seed, id)."""
    keyed = train.select(id_col, order_hash(f"sample{seed}", id_col).alias("_h"))
    ranked = global_rank(keyed, [], "_h", id_col)
    return ranked.where(F.col("rank") <= n).select(id_col)


def holdout_split(train: DataFrame, share: float = 0.2, seed: int = 2026, id_col: str = "imp_id") -> DataFrame:
    """(id, part): 'holdout' for exactly ceil(share * N) random rows, 'fit' for the rest."""
    n = train.count()
    size = math.ceil(share * n - 1e-9)
    keyed = train.select(id_col, order_hash(f"holdout{seed}", id_col).alias("_h"))
    ranked = global_rank(keyed, [], "_h", id_col)
    part = F.when(F.col("rank") <= size, F.lit("holdout")).otherwise(F.lit("fit"))
    return ranked.select(id_col, part.alias("part"))


def assign_folds(
    train: DataFrame, k: int, seed: int = 2026, id_col: str = "imp_id", label: str = "label", salt: str = "fold"
) -> DataFrame:
    """(id, fold) with fold = (rank - 1) mod k, rank over (label, hash, id).

    Ranking by label first deals each class out in turn, so fold sizes and
    each class's per-fold counts differ by at most 1.
    """
    keyed = train.select(id_col, clean_label(label).alias("_y"), order_hash(f"{salt}{seed}", id_col).alias("_h"))
    keyed = keyed.withColumn("_key", F.concat(F.col("_y").cast("string"), F.col("_h")))
    ranked = global_rank(keyed, [], "_key", id_col, digits=5)
    return ranked.select(id_col, F.pmod(F.col("rank") - 1, F.lit(k)).cast("int").alias("fold"))


def stratified_folds(
    train: DataFrame, k: int = 5, seed: int = 2026, id_col: str = "imp_id", label: str = "label", salt: str = "fold"
) -> DataFrame:
    """Stratified k folds; fails when a class has fewer than 2 rows or only one class exists."""
    n0, n1 = class_counts(train, label)
    if min(n0, n1) < 2:
        raise ValueError(f"stratified folds need at least 2 rows of each class, got {n0} and {n1}")
    return assign_folds(train, k, seed, id_col, label, salt)


def inner_folds(
    train: DataFrame, max_folds: int = 5, seed: int = 2026, id_col: str = "imp_id", label: str = "label"
) -> DataFrame:
    """Inner folds for out-of-fold encoding; fold is null when labels allow none."""
    n0, n1 = class_counts(train, label)
    k = feasible_fold_count(n0, n1, max_folds)
    if k is None:
        return train.select(id_col, F.lit(None).cast("int").alias("fold"))
    return assign_folds(train, k, seed, id_col, label, salt="inner")

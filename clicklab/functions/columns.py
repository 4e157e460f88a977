"""Cleaning expressions for dense counts, sparse tokens and the label.

Every function returns a ``Column`` made of built-in functions, so the work
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_numeric(c: str | Column) -> Column:
    """A double, with NaN (an unparsable value upstream) turned into null."""
    x = _col(c).cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))


def fill_clip(c: str | Column) -> Column:
    """Null, NaN and negative values become 0; other values are kept."""
    x = coerce_numeric(c)
    return F.when(x > 0, x).otherwise(F.lit(0.0))


def log_compress(c: str | Column) -> Column:
    """ln(1 + x) after ``fill_clip``; never null, at least 0."""
    return F.log1p(fill_clip(c))


def missing_flag(c: str | Column) -> Column:
    """1 when the value is null, NaN or negative, else 0."""
    x = coerce_numeric(c)
    return F.when(F.coalesce(x >= 0, F.lit(False)), F.lit(0)).otherwise(F.lit(1))


def fill_category(c: str | Column, token: str = "unk") -> Column:
    """Null becomes ``token``; every other value is kept byte for byte."""
    return F.coalesce(_col(c).cast("string"), F.lit(token))


def clean_label(c: str | Column = "label") -> Column:
    """The label as a 0/1 integer, null as 0."""
    return F.coalesce(_col(c).cast("int"), F.lit(0))


def order_hash(salt: str | int, key: str | Column) -> Column:
    """A reproducible pseudo-random order key: md5 of ``salt:key`` as hex.

    It depends only on the salt and the row key, never on partitioning, and
    DuckDB computes the same string with ``md5(salt || ':' || key)``.
    """
    return F.md5(F.concat(F.lit(f"{salt}:"), _col(key).cast("string")))

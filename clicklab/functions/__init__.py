"""Column expressions shared by the operators; all are built-in Spark functions."""

from clicklab.functions.columns import (
    clean_label,
    coerce_numeric,
    fill_category,
    fill_clip,
    log_compress,
    missing_flag,
    order_hash,
)

__all__ = [
    "clean_label",
    "coerce_numeric",
    "fill_category",
    "fill_clip",
    "log_compress",
    "missing_flag",
    "order_hash",
]

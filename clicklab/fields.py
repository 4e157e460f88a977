"""Field roles of the click log: one label, 13 dense counts, 26 sparse tokens."""

from __future__ import annotations

from pyspark.sql import types as T

LABEL = "label"
ROW_ID = "imp_id"
SPLIT = "split"

DENSE = [f"I{i}" for i in range(1, 14)]
SPARSE = [f"C{i}" for i in range(1, 27)]

# 40 columns of a raw log line: label, dense counts, sparse tokens.
LOG_FIELDS = [LABEL, *DENSE, *SPARSE]
N_LOG_FIELDS = len(LOG_FIELDS)

IMPRESSION_SCHEMA = T.StructType(
    [
        T.StructField(ROW_ID, T.LongType(), False),
        T.StructField(SPLIT, T.StringType(), False),
        T.StructField(LABEL, T.IntegerType(), True),
        *[T.StructField(c, T.DoubleType(), True) for c in DENSE],
        *[T.StructField(c, T.StringType(), True) for c in SPARSE],
    ]
)

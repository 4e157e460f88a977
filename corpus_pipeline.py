"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept and returns the
columns of ``documents``; the last returns each document's pieces. A stage's
result is written and read again, so that a lost executor costs no earlier
stage. Rows without an id are judged like all others, by an id made from their
text. Of rows that repeat both id and text one stays. Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab.llm import decontaminate, jobs, neardup, pieces, substring, toxicity
from clicklab.llm.tables import small_side
from clicklab.session import work_dir
from clicklab.sources.tables import read_table


def _own_id() -> Column:
    """A row's id; rows without one get ids above all others, so that of near duplicates a named one stays."""
    return F.coalesce(F.col("doc_id").cast("long"), F.expr("(xxhash64(text) & 4611686018427387903) | 4611686018427387904"))


def _named(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _own_id())


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    gone = small_side(ids.select(F.col("doc_id").alias("__id")).distinct())
    return docs.withColumn("__id", _own_id()).join(gone, "__id", "left_anti").select(docs.columns)


def _once(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated rows; only texts that repeat under their id are shuffled."""
    keyed = docs.withColumn("__key", F.xxhash64(_own_id(), "text"))
    again = small_side(keyed.groupBy("__key").count().where("count > 1").select("__key"))
    repeated = keyed.join(again, "__key", "left_semi").dropDuplicates(["doc_id", "text"])
    return keyed.join(again, "__key", "left_anti").unionByName(repeated).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    scored = toxicity.toxicity(_named(docs), read_table(spark, data_dir, "labels"))
    return _without(docs, scored.where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return _once(_without(docs, neardup.near_duplicates(_named(docs)).where("not kept")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has; those left without a word go."""
    kept = substring.remove_repeats(docs, with_row=True).where("n_removed = 0 or n_removed < n_words")
    new = {"doc_id": F.col("doc_id"), "text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return kept.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, decontaminate.contained_items(_named(docs), read_table(spark, data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of each document."""
    return pieces.encode(docs, jobs.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs

"""The corpus stages on rows without an id and on repeated rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from clicklab.session import checkpoint_root
from clicklab.sources.tables import read_table


@pytest.fixture(scope="module")
def docs(spark, small):
    """The small documents, each once more without its id, and some rows twice."""
    checkpoint_root(spark)
    rows = read_table(spark, small, "documents")
    return rows.unionByName(rows.withColumn("doc_id", F.lit(None).cast("long"))).unionByName(rows.where("doc_id % 5 = 0")).checkpoint()


def _texts(df) -> tuple[set, set]:
    rows = df.select("doc_id", "text").collect()
    return {r.text for r in rows if r.doc_id is not None}, {r.text for r in rows if r.doc_id is None}


@pytest.mark.parametrize("stage", [P.drop_toxic, P.drop_benchmark_leaks])
def test_rows_without_an_id_are_judged_by_their_text(spark, small, docs, stage):
    kept = stage(spark, docs, small)
    named, unnamed = _texts(kept)
    assert named == unnamed and 0 < len(named) < len(_texts(docs)[0])
    assert kept.schema == docs.schema


def test_one_row_of_each_group_stays(spark, small, docs):
    kept = P.drop_near_duplicates(spark, docs, small)
    alone = P.drop_near_duplicates(spark, read_table(spark, small, "documents"), small)
    has_words = F.trim(F.coalesce("text", F.lit(""))) != ""
    ids = lambda df: sorted(r.doc_id for r in df.where(has_words).select("doc_id").collect())
    assert ids(kept.where("doc_id is not null")) == ids(alone)
    assert kept.where(has_words & F.col("doc_id").isNull()).count() == 0


def test_empty_tables(spark, small, docs):
    none = docs.limit(0).checkpoint()
    assert P.drop_near_duplicates(spark, none, small).count() == P.drop_benchmark_leaks(spark, none, small).count() == 0

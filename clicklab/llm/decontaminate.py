"""Benchmark items inside long documents, by MinHash containment search.

An item is short and a document long, so their Jaccard similarity says little;
what counts is the share of the item's shingles that a document has. Items are
put into classes by size. Each class keeps as many of an item's smallest
hashes as guarantee that a document with enough of its shingles has one of
them, so the search misses nothing. Candidates are then judged on all shingles.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklab.llm.shingles import normal_words, shingles
from clicklab.llm.tables import small_side


def contained_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", percent: int = 80, size: int = 5
) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_common, containment) for each item that a document contains.

    Words are lower-cased runs of letters and digits. A document contains an
    item if it has at least ``percent`` of the item's distinct ``size``-word
    shingles. An item of fewer words is
    one shingle of its own length, and a document contains it if these words follow
    each other anywhere in it.

    Null or empty texts and items match nothing; rows without an id are left
    out. Rows that share a doc_id are one document, rows that share an item_id
    and a text one item. Other columns are ignored.
    """
    items = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item_id"), normal_words(F.col(item_text_col).cast("string")).alias("words"))
    short = [r.n for r in items.select(F.size("words").alias("n")).where(F.col("n").between(1, size - 1)).distinct().collect()]

    def doc_shingles() -> Column:
        """Also those of the lengths that short items have."""
        words = normal_words(F.col("text"))
        return F.concat(*[shingles(words, n) for n in (size, *sorted(short))]) if short else shingles(words, size)

    items = items.withColumn("hashes", shingles(F.col("words"), size)).select("item_id", F.array_sort(F.array_distinct("hashes")).alias("hashes")).where("size(hashes) > 0").distinct()
    items = items.select("item_id", F.size("hashes").alias("n_shingles"), F.xxhash64("hashes").alias("version"), "hashes")
    largest = F.pow(2, F.ceil(F.log2("n_shingles"))).cast("int")  # of the size class
    keep = F.least(F.floor(largest * (100 - percent) / 100).cast("int") + 1, F.col("n_shingles"))
    sketch = items.select("item_id", "version", F.explode(F.slice("hashes", F.lit(1), keep)).alias("hash"))
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null")
    found = docs.select("doc_id", F.explode(doc_shingles()).alias("hash")).join(small_side(sketch), "hash").select("doc_id", "item_id", "version").distinct()
    found = small_side(found)
    near = docs.join(small_side(found.select("doc_id").distinct()), "doc_id", "left_semi")
    own = near.select("doc_id", F.explode(F.array_distinct(doc_shingles())).alias("hash"))
    every = small_side(items.select("item_id", "version", "n_shingles", F.explode("hashes").alias("hash")))
    common = own.join(every, "hash").join(found, ["doc_id", "item_id", "version"], "left_semi").distinct().groupBy("doc_id", "item_id", "version", "n_shingles").agg(F.count("*").alias("n_common"))
    common = common.where(100 * F.col("n_common") >= percent * F.col("n_shingles")).withColumn("containment", F.col("n_common") / F.col("n_shingles"))
    best = common.groupBy("doc_id", "item_id").agg(F.max(F.struct("containment", "n_shingles", "n_common")).alias("m"))
    return best.select("doc_id", "item_id", "m.n_shingles", "m.n_common", "m.containment")

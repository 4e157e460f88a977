"""Near-duplicate documents by MinHash with tensored banding.

A table key needs several minhashes. Instead of new minhashes for each table,
two small collections of half keys are made, and every pair of a half key of
one collection with one of the other is a table: ``halves`` ** 2 tables cost
2 * ``halves`` half keys. Keys only propose clusters; links are confirmed on
the full shingle sets, so that no false link is reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.llm.components import components
from clicklab.llm.words import LOWER, Words, mix, shingle_sets, text_slices
from clicklab.session import checkpoint_root

PER_HALF = 2


def _signatures(size: int, halves: int):
    """Per text: number of shingles, two sums that identify the set, and the half keys."""
    n = 2 * halves * PER_HALF
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                sets, limits = shingle_sets(Words(texts, LOWER), size)
                count = np.diff(limits)
                some, at = count > 0, limits[:-1][count > 0]
                keys = np.zeros((len(texts), 2 * halves), np.uint64)
                sums = np.zeros((len(texts), 2), np.uint64)
                if len(at):
                    sums[some, 0] = np.add.reduceat(sets, at)
                    sums[some, 1] = np.add.reduceat(mix(sets ^ factors[0]), at)
                    for k, factor in enumerate(factors):
                        least = np.minimum.reduceat(sets * factor, at)
                        keys[some, k // PER_HALF] = mix(keys[some, k // PER_HALF] + least + np.uint64(k + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array(count.astype(np.int64)),
                        pa.array(sums[:, 0].view(np.int64)),
                        pa.array(sums[:, 1].view(np.int64)),
                        pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), 2 * halves).cast(pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "s1", "s2", "half_keys"],
                )

    return run


def _sets(size: int):
    """The sorted shingle hashes of each text, packed into one binary value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                sets, limits = shingle_sets(Words(texts, LOWER), size)
                own = [sets[a:b].tobytes() for a, b in zip(limits[:-1], limits[1:])]
                rest = [batch.column(c).slice(first, len(texts)) for c in ("cluster", "tile", "node")]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(own, pa.binary())], ["cluster", "tile", "node", "shingles"])

    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A component number for each set, where sets link if 100 * common >= ``percent`` * union.

    A search from one set at a time, which compares it with all sets not yet
    reached; members of a dense group leave the search at once, so its cost
    follows the number of sets and not of pairs.
    """
    sizes = np.array([len(s) for s in sets])
    limits = np.concatenate([[0], np.cumsum(sizes)])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1] if len(sets) else np.zeros(0, int)
    group = np.full(len(sets), -1)
    mark = np.zeros(ids.max() + 1 if len(ids) else 1, np.int64)
    left = np.flatnonzero(sizes > 0)
    held, at = ids, limits[:-1][left]
    for seed in range(len(sets)):
        if group[seed] >= 0:
            continue
        group[seed] = seed
        todo = [seed]
        while todo and len(left):
            own = ids[limits[(x := todo.pop())] : limits[x + 1]]
            open_ = group[left] < 0
            if 2 * open_.sum() < len(left):  # carry on with the rest only
                left = left[open_]
                if not len(left):
                    break
                held = np.concatenate([ids[limits[i] : limits[i + 1]] for i in left])
                at = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
                open_ = np.ones(len(left), bool)
            mark[own] = 1
            common = np.add.reduceat(mark[held], at)
            mark[own] = 0
            near = left[open_ & (100 * common >= percent * (len(own) + sizes[left] - common))]
            group[near] = seed
            todo += near.tolist()
    return group


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        node = table.column("node").to_numpy()
        group = linked([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()], percent)
        return pa.table({"cluster": table.column("cluster"), "a": node, "b": node[group]})

    return run


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 80,
    size: int = 5,
    halves: int = 8,
    group_shingles: int = 8_000_000,
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Words are lower-cased in A-Z; a document's set has its distinct
    ``size``-word shingles, or its whole word sequence if it is shorter. Two
    documents link if 100 * common >= ``percent`` * union. ``component_id`` is
    the smallest id that links reach, ``kept`` marks the document that has it.

    Documents with equal sets count once in the search, so exact copies cost
    one aggregation. Clusters that share keys are searched in one task up to
    ``group_shingles`` shingles; larger ones are dealt over tasks, and
    documents outside a cluster's main component visit all of them.

    Null or empty text: no shingles, its own component, kept. Repeated rows
    stay or go together. A null id counts as larger than any other and is kept
    only where no other document has its text. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = docs.mapInArrow(
        _signatures(size, halves), "doc_id long, n_shingles long, s1 long, s2 long, half_keys array<long>"
    ).checkpoint()
    classes = (
        rows.where("n_shingles > 0 and doc_id is not null")
        .groupBy("n_shingles", "s1", "s2")
        .agg(F.min("doc_id").alias("node"), F.min("half_keys").alias("half_keys"))
        .checkpoint()
    )
    pairs = [F.xxhash64(F.lit(i * halves + j), F.col("half_keys")[i], F.col("half_keys")[halves + j]) for i in range(halves) for j in range(halves)]
    keys = classes.select("node", F.explode(F.array(*pairs)).alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most").drop("most")
    clusters = components(keys.join(shared, "key").select(F.col("node").alias("a"), "b"))
    members = clusters.withColumnRenamed("component", "cluster").join(
        classes.groupBy("node").agg(F.max("n_shingles").alias("n")), "node"
    )
    weight = members.groupBy("cluster").agg(F.ceil(F.sum("n") / F.lit(group_shingles)).cast("int").alias("tiles"))
    members = members.join(weight, "cluster").select(
        F.col("node").alias("doc_id"), "node", "cluster", F.when(F.col("tiles") == 1, 0).otherwise(F.pmod(F.xxhash64("node"), 2 * F.col("tiles"))).cast("int").alias("tile")
    )
    sets = (
        docs.join(members, "doc_id").select("cluster", "tile", "node", "text")
        .mapInArrow(_sets(size), "cluster long, tile int, node long, shingles binary")
        .dropDuplicates(["node", "shingles"])
        .checkpoint()
    )
    found = _found(sets, percent).checkpoint()
    large = weight.where("tiles > 1").checkpoint()
    if not large.isEmpty():
        found = _across(sets.join(large, "cluster"), found, percent)
    joined = components(found.select("a", "b"))
    component = classes.join(joined, "node", "left").select("n_shingles", "s1", "s2", F.coalesce("component", "node").alias("component"))
    out = rows.drop("half_keys").join(component, ["n_shingles", "s1", "s2"], "left")
    component_id = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept"))


def _found(sets: DataFrame, percent: int) -> DataFrame:
    return sets.groupBy("cluster", "tile").applyInArrow(_links(percent), "cluster long, a long, b long")


def _across(sets: DataFrame, found: DataFrame, percent: int, hubs: int = 64) -> DataFrame:
    """Links between the tasks of large clusters.

    Two documents of a cluster's main component need no further test. Any
    other document is sent to every task of its cluster once, one of each
    component first and ``hubs`` of a cluster at a time, unless it joins the
    main component before.
    """
    nodes = sets.select("cluster", "node", "tiles").checkpoint()
    seen = None
    while True:
        state = nodes.join(components(found.select("a", "b")), "node", "left").withColumn("component", F.coalesce("component", "node"))
        sizes = state.groupBy("cluster", "component").agg(F.count("*").alias("n"))
        main = sizes.groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
        rest = state.join(main, "cluster").where("component <> main")
        rest = rest if seen is None else rest.join(seen, ["cluster", "node"], "left_anti")
        first = rest.groupBy("cluster", "component").agg(F.min("node").alias("node"), F.first("tiles").alias("tiles"))
        salted = first.groupBy("cluster", F.pmod(F.xxhash64("node"), F.lit(hubs)).alias("salt"))
        chosen = salted.agg(F.min("node").alias("node"), F.first("tiles").alias("tiles")).drop("salt").checkpoint()
        if chosen.isEmpty():
            return found
        guests = chosen.select("cluster", "node", F.explode(F.sequence(F.lit(0), 2 * F.col("tiles") - 1)).alias("tile"))
        sent = sets.select("cluster", "node", "shingles").join(guests, ["cluster", "node"]).select("cluster", "tile", "node", "shingles")
        more = _found(sets.select(sent.columns).join(chosen.select("cluster").distinct(), "cluster").unionByName(sent), percent)
        found = found.unionByName(more).where("a <> b").distinct().checkpoint()
        seen = chosen.select("cluster", "node") if seen is None else seen.unionByName(chosen.select("cluster", "node"))

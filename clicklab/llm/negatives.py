"""Hard negatives for contrastive training, by exact integer inner products.

Anchors and candidates meet in tiles: each has a bucket by a hash of its id,
and a tile holds one bucket of either. A task multiplies the integer matrices
of its tile by Strassen's recursion and keeps a few best candidates for each
anchor. Such heaps merge, so what leaves a tile doesn't grow with it. A first
pass finds each anchor's positives, a second one the negatives whose scores lie
in a window below a positive's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a bucket, and the number of candidate buckets that small tables are dealt over.
BUCKET_ROWS, LEAST_BUCKETS = 250_000, 16
#: Anchors and candidates whose scores are in memory at once.
STEP = (512, 4096)
#: Scores up to this size are exact in double precision.
EXACT = 1 << 53

_LEAST = np.iinfo(np.int64).min


def multiply(a: np.ndarray, b: np.ndarray, leaf: int = 32) -> np.ndarray:
    """The product of two int64 matrices by Strassen's recursion, with odd sides padded by zeros."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        if a.size and b.size and k * int(np.abs(a).max()) * int(np.abs(b).max()) < EXACT:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(x, 2) for x in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(x, 2) for x in np.vsplit(b, 2))
    p1, p2, p3 = multiply(a11 + a22, b11 + b22, leaf), multiply(a21 + a22, b11, leaf), multiply(a11, b12 - b22, leaf)
    p4, p5 = multiply(a22, b21 - b11, leaf), multiply(a11 + a12, b22, leaf)
    p6, p7 = multiply(a21 - a11, b11 + b12, leaf), multiply(a12 - a22, b21 + b22, leaf)
    out = np.empty((len(a), b.shape[1]), np.int64)
    h, w = len(a) // 2, b.shape[1] // 2
    out[:h, :w], out[:h, w:] = p1 + p4 - p5 + p7, p3 + p5
    out[h:, :w], out[h:, w:] = p2 + p4, p1 - p2 + p3 + p6
    return out[:m, :n]


def _whole_numbers(scale: int):
    """Vectors as the bytes of floor(scale * x), in the narrowest integers that hold a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False)).clip(-(2.0**62), 2.0**62).astype(np.int64)
            most = int(np.abs(values).max(initial=0))
            kind = next(t for t in (np.int16, np.int32, np.int64) if most <= np.iinfo(t).max)
            limits = np.cumsum([0, *vectors.value_lengths().to_pylist()]) * np.dtype(kind).itemsize
            packed = pa.Array.from_buffers(pa.binary(), len(vectors), [None, pa.py_buffer(limits.astype(np.int32)), pa.py_buffer(values.astype(kind))])
            width = pa.array(np.full(len(vectors), np.dtype(kind).itemsize, np.int8))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), width, packed], ["id", "label", "width", "packed"])

    return run


def _matrix(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The rows by rising id, one for each id, and their vectors; shorter ones end in zeros."""
    table = table.sort_by([(c, "ascending") for c in ("id", "label", "width", "packed")])
    ids = table.column("id").to_numpy()
    table = table.take(np.flatnonzero(np.diff(ids, prepend=ids[0] - 1 if len(ids) else 0)))
    width, packed = table.column("width").to_numpy(), table.column("packed").to_pylist()
    vectors = [np.frombuffer(p, f"i{w}") for p, w in zip(packed, width)]
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return table, out


def _best(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``most`` highest scores, ties by lower column; the least number is no score."""
    rows, columns = np.nonzero(scores > _LEAST)
    if scores.shape[1] > most and len(rows) > most * len(scores):
        limit = np.partition(scores, -most, axis=1)[:, -most, None]
        rows, columns = np.nonzero((scores >= limit) & (scores > _LEAST))
    order = np.lexsort((-scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < most], columns[place < most]


def _scores(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of a tile: the anchors' slice, the candidates' ids, their scores, and whether the labels are equal."""
    (anchors, a), (rows, b) = _matrix(anchors), _matrix(rows)
    size = min(a.shape[1], b.shape[1])  # beyond it, one side has zeros only
    a, b = a[:, :size], np.ascontiguousarray(b[:, :size].T)
    ids, labels, own = rows.column("id").to_numpy(), rows.column("label").to_numpy(), anchors.column("label").to_numpy()
    for i in range(0, len(a), STEP[0]):
        for j in range(0, len(ids), STEP[1]):
            part, other = slice(i, i + STEP[0]), slice(j, j + STEP[1])
            yield part, ids[other], multiply(a[part], b[:, other]), own[part, None] == labels[other]


def _positives(most: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if anchors.num_rows and rows.num_rows:
            names = np.unique(anchors.column("id").to_numpy())
            for part, ids, scores, same in _scores(anchors, rows):
                at, to = _best(np.where(same & (names[part, None] != ids), scores, _LEAST), most)
                found.append((names[part][at], ids[to], scores[at, to]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))))

    return run


def _negatives(most: int, low: int, high: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 5]
        if anchors.num_rows and rows.num_rows:
            own = _matrix(anchors)[0]
            names, positives = own.column("id").to_numpy(), own.column("positives").to_pylist()
            places = max(map(len, positives))
            # Python's own numbers, so that no product overflows
            known = [[(p["positive_id"], s := p["positive_score"], -(-low * s // 100), high * s // 100) for p in ps] for ps in positives]
            known = np.array([[*k, *[(0, 0, 1, 0)] * (places - len(k))] for k in known], np.int64)
            for part, ids, scores, same in _scores(anchors, rows):
                for k in range(places):
                    ids_k, scores_k, least, greatest = known[part, k].T
                    fits = ~same & (scores >= least[:, None]) & (scores <= greatest[:, None])
                    at, to = _best(np.where(fits, scores, _LEAST), most)
                    found.append((names[part][at], ids_k[at], scores_k[at], ids[to], scores[at, to]))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found)))))

    return run


def _first(rows: DataFrame, keys: list[str], kind: str, most: int) -> DataFrame:
    """The best ``most`` rows of each key with their ``rank``; Spark prunes each task's rows before it moves them."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchor`` says which rows are anchors. A score is the inner product of
    two vectors whose components are floor(``scale`` * x). An anchor's positives
    are the best ``positives`` other rows of its label. For each of them come
    the best ``negatives`` rows of other labels that score from ``low`` to
    ``high`` percent of the positive. Ties go to the smaller id.

    Rows with a null id, label, vector or component, or a component that isn't
    finite, take no part. Rows that repeat an id count once: the one with the
    smallest label, then vector. A shorter vector has zeros for what it lacks.
    Other columns are ignored. Scores must fit a 64-bit integer.
    """
    rows = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    n, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    across, down = max(LEAST_BUCKETS, -(-n // bucket_rows)), max(1, -(-n_anchors // bucket_rows))
    pack = lambda df: df.select("id", "label", "vector").mapInArrow(_whole_numbers(scale), "id long, label long, width byte, packed binary")
    bucket = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = pack(rows).withColumn("c", bucket(across)).withColumn("a", every(down)).groupBy("a", "c")
    anchors = pack(rows.where("is_anchor")).withColumn("a", bucket(down))
    tiles = lambda own: own.withColumn("c", every(across)).groupBy("a", "c").cogroup(candidates)

    near = tiles(anchors).applyInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive", positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    fields = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = tiles(anchors.join(near, "id")).applyInArrow(_negatives(negatives, low, high), fields)
    found = _first(found, ["anchor_id", "positive_id"], "negative", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

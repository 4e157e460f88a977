"""Toxic texts by non-negative positive-unlabelled learning.

Only confirmed toxic texts count as labels; every other text is unlabelled,
since what nobody has flagged may still be toxic. The risk of the negative
class is estimated from unlabelled texts less the share that the class prior
says is toxic, and is never taken below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.llm.words import LETTERS, Words, mix, span_hashes, text_slices

SLOTS = 1 << 18
#: Text whose features are made at once; they take some thirty times its size in memory.
SLICE_BYTES = 1 << 20
#: Byte lengths of the word beginnings that are features beside the whole word.
BEGINNINGS = (4, 5)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct feature slots: (slots, limits)."""
    words = Words(texts, LETTERS)
    doc = np.repeat(np.arange(len(texts), dtype=np.int64), words.count) * SLOTS
    found = []
    for k, most in enumerate((1 << 62, *BEGINNINGS)):
        h = span_hashes(words.data, words.start, np.minimum(words.end, words.start + most))
        found.append(doc + (mix(h + np.uint64(k)) % np.uint64(SLOTS)).astype(np.int64))
    both = np.unique(np.concatenate(found))
    return (both % SLOTS).astype(np.int32), np.searchsorted(both, np.arange(len(texts) + 1) * SLOTS)


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column("text"), SLICE_BYTES):
            slots, limits = features(texts)
            own = [slots[a:b].tobytes() for a, b in zip(limits[:-1], limits[1:])]
            rest = [batch.column(c).slice(first, len(texts)) for c in ("member", "toxic")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(own, pa.binary())], ["member", "toxic", "slots"])


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, epochs: int = 30, batches: int = 20, rate: float = 0.05, decay: float = 1e-5, least: float = 4.0, seed: int = 7) -> np.ndarray:
    """Weights of the slots and, last, the bias.

    Only slots that positive texts have more often than others, by ``least``
    standard errors, get a weight; the many rare words would fit noise.
    """
    weights, draw = np.zeros(SLOTS + 1), np.random.default_rng(seed)
    weights[-1] = np.log(prior / (1 - prior))
    if not positive or not unlabelled:
        return weights
    p, u = (np.bincount(np.concatenate(x), minlength=SLOTS) for x in (positive, unlabelled))
    share = (p + u + 1) / (len(positive) + len(unlabelled) + 1)
    error = np.sqrt(share * (1 / len(positive) + 1 / len(unlabelled)))
    used = np.flatnonzero(p / len(positive) - u / len(unlabelled) > least * error)
    place = np.full(SLOTS, -1)
    place[used] = np.arange(len(used))
    short = lambda texts: [np.append(x[x >= 0], len(used)) for x in (place[t] for t in texts)]
    positive, unlabelled = short(positive), short(unlabelled)
    w, m, v, step = np.append(np.zeros(len(used)), weights[-1]), 0.0, 0.0, 0
    for _ in range(epochs):
        parts = zip(np.array_split(draw.permutation(len(positive)), batches), np.array_split(draw.permutation(len(unlabelled)), batches))
        for p, u in parts:
            if not len(p) or not len(u):
                continue
            texts = [positive[i] for i in p] + [unlabelled[i] for i in u]
            sizes, slots = np.array([len(t) for t in texts]), np.concatenate(texts)
            score = 1 / (1 + np.exp(-np.clip(np.add.reduceat(w[slots], np.cumsum(sizes) - sizes), -30, 30)))
            sp, su = score[: len(p)], score[len(p) :]
            rise = score * (1 - score)  # the loss of a text is its score, or 1 less its score if it is positive
            slope = np.concatenate([-2 * prior * rise[: len(p)] / len(p), rise[len(p) :] / len(u)])
            if su.mean() < prior * sp.mean():  # the negative class would have less than no risk: give back what it has overfitted
                slope = np.concatenate([prior * rise[: len(p)] / len(p), -rise[len(p) :] / len(u)])
            g = np.bincount(slots, np.repeat(slope, sizes), len(w)) + decay * np.append(w[:-1], 0)
            step += 1
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    weights[used], weights[-1] = w[:-1], w[-1]
    return weights


def _train_member(prior: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("toxic", "ascending"), ("slots", "ascending")])
        slots = [np.frombuffer(x, np.int32) for x in table.column("slots").to_pylist()]
        toxic = table.column("toxic").to_pylist()
        weights = train([s for s, t in zip(slots, toxic) if t], [s for s, t in zip(slots, toxic) if not t], prior)
        return pa.table({"member": table.column("member")[:1], "weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary())})

    return run


def fit(docs: DataFrame, labels: DataFrame, held_out, max_positive: int = 8_000, max_unlabelled: int = 32_000, members: int = 4) -> np.ndarray:
    """Mean weights of ``members`` classifiers, each trained by one task on its share of a bounded sample.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic. Rows that
    ``held_out`` marks give neither labels nor texts. The sample has about
    ``max_positive`` toxic and ``max_unlabelled`` other texts at most; the
    class prior is the toxic share of all labels that may be used.
    """
    labels = labels.where(~held_out & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    seen, toxic = labels.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = min(max(toxic / max(seen, 1), 0.001), 0.5)
    draw = lambda n, most: F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(n, 1)))
    positive = labels.where("toxic = 1").where(draw(toxic, max_positive)).select("doc_id", F.lit(1).alias("toxic"))
    rest = docs.where(~held_out & F.col("doc_id").isNotNull())
    some = draw(rest.count(), max_unlabelled)
    sample = rest.join(F.broadcast(positive), "doc_id", "left").where(F.col("toxic").isNotNull() | some)
    sample = sample.select(F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(members)).cast("int").alias("member"), F.coalesce("toxic", F.lit(0)).alias("toxic"), "text")
    rows = sample.mapInArrow(_featurize, "member int, toxic int, slots binary").groupBy("member").applyInArrow(_train_member(prior), "member int, weights binary").orderBy("member").collect()
    found = [np.frombuffer(r.weights, np.float32) for r in rows]
    return np.mean(found, axis=0) if found else train([], [], prior)


def _score(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), SLICE_BYTES):
                slots, limits = features(texts)
                total = np.diff(np.concatenate([[0.0], np.cumsum(weights[slots], dtype=np.float64)])[limits]) + weights[-1]
                rest = [batch.column(k).slice(first, len(texts)) for k, c in enumerate(batch.schema.names) if c != "text"]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], [*(c for c in batch.schema.names if c != "text"), "score"])

    return run


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3, held_out=None) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of ``docs``.

    ``labels`` has doc_id and toxic (1 for confirmed toxic texts). ``held_out``
    is a condition on doc_id for rows from which nothing is learnt. The score
    rests on the text alone. Null or empty text gets the score that the class
    prior gives; a null id can't be labelled or held out but is scored. Rows
    with equal texts get equal scores. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    apart = F.coalesce(F.lit(False) if held_out is None else held_out, F.lit(False))
    weights = fit(docs, labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")), apart)
    scored = docs.withColumn("held_out", apart).mapInArrow(_score(weights), "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

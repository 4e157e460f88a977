"""Text quality rules with an n-gram perplexity band for each language.

The language model predicts each word from the two before it, with modified
Kneser-Ney smoothing over word trigrams, bigrams and words. Spark counts them
over the whole corpus; each level is a table that is joined with the next, so
the model may grow with the corpus and no task holds all of it. A text would
find its own trigrams in a model that has counted it, and any order of words
would look usual; so texts fall into two halves by their hash, and each half
is judged by the counts of the other.

Below single words stands their spelling: a model of bytes in 64 symbols that
predicts one from the three before it. A 4-gram of symbols is a 24-bit number,
so this part has at most 2 ** 24 entries and can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklab.llm.words import LOWER, Words, text_slices, window_hashes, mix
from clicklab.session import checkpoint_root

#: Symbol 0 stands before a text. Then letters a-z, white space, digits, sentence
#: marks, brackets and quotes, other ASCII; other bytes by their last five bits.
SYMBOLS = np.full(256, 31, np.uint8)
SYMBOLS[97:123] = SYMBOLS[65:91] = np.arange(1, 27)
SYMBOLS[[9, 10, 11, 12, 13, 32]] = 27
SYMBOLS[48:58] = 28
SYMBOLS[list(b".,;:!?")] = 29
SYMBOLS[list(b"()[]{}\"'`")] = 30
SYMBOLS[128:] = 32 + np.arange(128) % 32
ORDER, BITS = 4, 6

_MARKS = np.zeros(256, bool)
_MARKS[list(b"#*$%&|<>")] = True


def grams(words: Words) -> np.ndarray:
    """The 4-gram that ends at each byte; none reaches back over the start of a text."""
    size = len(words.data) - 8
    symbols = SYMBOLS[words.data[:size]].astype(np.int32)
    out = symbols.copy()
    place = np.arange(size) - np.repeat(words.limits[:-1], np.diff(words.limits))
    for k in range(1, ORDER):
        out[k:] |= np.where(place[k:] >= k, symbols[:-k], 0) << (BITS * k)
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << (ORDER * BITS), np.int64)
    for batch in batches:
        for _, texts in text_slices(batch.column(0)):
            found, n = np.unique(grams(Words(texts)), return_counts=True)
            total[found] += n
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], ["gram", "n"])


def discounts(n: list[int]) -> list[float]:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and more, where ``n`` grams have a count of 1, 2, 3 and 4."""
    n = [max(k, 1) for k in n]
    y = n[0] / (n[0] + 2 * n[1])
    return [0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))]


class KneserNey:
    """A modified Kneser-Ney model of symbols from sorted 4-gram numbers and their counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        raw = [(keys, counts)]
        for order in range(ORDER - 1, 0, -1):  # shorter grams count the symbols seen before them
            raw.append(np.unique(raw[-1][0] & ((1 << (BITS * order)) - 1), return_counts=True))
        self.levels: list[tuple[np.ndarray, ...]] = []  # shortest first: keys, probabilities, contexts, what a context leaves to shorter ones
        for keys, counts in reversed(raw):
            cut = np.array(discounts([int((counts == k).sum()) for k in range(1, 5)]))
            context = keys >> BITS
            first = np.flatnonzero(np.diff(context, prepend=-1))
            total = np.add.reduceat(counts, first) if len(first) else np.zeros(0)
            off = cut[np.minimum(counts, 3)]
            rest = (np.add.reduceat(off, first) if len(first) else total) / total
            size = np.diff(np.append(first, len(keys)))
            own = (counts - off) / np.repeat(total, size)
            below = self.probability(keys & ((1 << (BITS * len(self.levels))) - 1), len(self.levels))
            self.levels.append((keys, own + np.repeat(rest, size) * below, context[first], rest))

    def probability(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Of the last symbol of each gram, given the ones before."""
        if order == 0:
            return np.full(len(grams), 1 / (1 << BITS))
        keys, p, contexts, rest = self.levels[order - 1]
        if not len(keys):
            return np.full(len(grams), 1 / (1 << BITS))
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out = p[at]
        new = np.flatnonzero(keys[at] != grams)
        if len(new):
            context = grams[new] >> BITS
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            left = np.where(contexts[at] == context, rest[at], 1.0)
            out[new] = left * self.probability(grams[new] & ((1 << (BITS * (order - 1))) - 1), order - 1)
        return out


def fit(docs: DataFrame, text_col: str = "text") -> KneserNey:
    """The spelling model of all texts."""
    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(_count, "gram long, n long")
    table = counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow().sort_by("gram")
    return KneserNey(table.column("gram").to_numpy().astype(np.int32), table.column("n").to_numpy())


def _losses(model: KneserNey, words: Words) -> np.ndarray:
    return -np.log(model.probability(grams(words)).astype(np.float64))


def _trigrams(model: KneserNey | None):
    """(key, u, v, w) for each word w after u and v, and with ``model`` the loss of its spelling; 0 stands before a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                words = Words(texts, LOWER)
                w = words.hashes().view(np.int64)
                place = np.arange(len(w)) - np.repeat(words.of[:-1], words.count)
                before = [np.where(place >= k, np.roll(w, k), 0) for k in (2, 1)]
                keys = batch.column("key").slice(first, len(texts)).to_numpy()
                columns = {"key": np.repeat(keys, words.count), "u": before[0], "v": before[1], "w": w}
                if model:
                    sums = np.concatenate([[0], np.cumsum(_losses(model, words))])
                    columns["spelling"] = sums[words.end] - sums[words.start]
                whole = pa.RecordBatch.from_pydict(columns)
                for k in range(0, len(w), 100_000):
                    yield whole.slice(k, 100_000)

    return run


def _smoothed(level: DataFrame, context: list[str], shorter: DataFrame | None = None, suffix: list[str] | None = None) -> DataFrame:
    """For each gram and half h: ``seen_h``, its probability by counts, and ``left_h``, the share that its spelling gets.

    ``level`` has the grams with their counts ``n_0`` and ``n_1``; ``shorter``
    is the smoothed level below, found by the columns ``suffix``. Joins are
    merged: before a run, Spark takes these tables for far smaller than they are.
    """
    found = level.agg(*[F.count_if(F.col(f"n_{h}") == k) for h in (0, 1) for k in (1, 2, 3, 4)]).first()
    cuts = [discounts(list(found[:4])), discounts(list(found[4:]))]

    def cut(h: int) -> Column:
        return F.get(F.array(*map(F.lit, cuts[h])), F.least(F.col(f"n_{h}"), F.lit(3)).cast("int"))

    sums = level.groupBy(*context).agg(*[x for h in (0, 1) for x in (F.sum(f"n_{h}").alias(f"all_{h}"), F.sum(cut(h)).alias(f"off_{h}"))])
    rows = level.join(sums.hint("merge"), context) if context else level.crossJoin(F.broadcast(sums))
    known = lambda h, x, other: F.when(F.col(f"all_{h}") > 0, x / F.col(f"all_{h}")).otherwise(F.lit(other))
    own = {h: (known(h, F.col(f"n_{h}") - cut(h), 0.0), known(h, F.col(f"off_{h}"), 1.0)) for h in (0, 1)}
    grams = [c for c in level.columns if c not in ("n_0", "n_1")]
    rows = rows.select(*grams, *[x for h in (0, 1) for x in (own[h][0].alias(f"own_{h}"), own[h][1].alias(f"rest_{h}"))])
    if shorter is None:
        return rows.select(*grams, *[F.col(f"{a}_{h}").alias(f"{b}_{h}") for h in (0, 1) for a, b in (("own", "seen"), ("rest", "left"))])
    rows = rows.join(shorter.hint("merge"), suffix)
    seen = [(F.col(f"own_{h}") + F.col(f"rest_{h}") * F.col(f"seen_{h}")).alias(f"seen_{h}") for h in (0, 1)]
    return rows.select(*grams, *seen, *[(F.col(f"rest_{h}") * F.col(f"left_{h}")).alias(f"left_{h}") for h in (0, 1)])


def word_losses(texts: DataFrame, spelling: KneserNey) -> DataFrame:
    """(key, word_loss): the summed negative log probability of the words of each text.

    ``texts`` has ``key``, a hash of the text, and ``text``. Rows with equal
    texts add up; divide by their number. Texts without words have no row.
    """
    half = F.col("key").bitwiseAND(1)
    counts = lambda of: [F.count_if(of(h)).alias(f"n_{h}") for h in (0, 1)]
    threes = texts.mapInArrow(_trigrams(None), "key long, u long, v long, w long")
    threes = threes.groupBy("u", "v", "w").agg(*counts(lambda h: half == h)).checkpoint()
    twos = threes.groupBy("v", "w").agg(*counts(lambda h: F.col(f"n_{h}") > 0)).checkpoint()  # shorter grams count the words seen before them
    ones = twos.groupBy("w").agg(*counts(lambda h: F.col(f"n_{h}") > 0)).checkpoint()
    model = _smoothed(threes, ["u", "v"], _smoothed(twos, ["v"], _smoothed(ones, []), ["w"]), ["v", "w"])
    words = texts.mapInArrow(_trigrams(spelling), "key long, u long, v long, w long, spelling double").join(model.hint("merge"), ["u", "v", "w"])
    other = lambda c: F.when(half == 0, F.col(f"{c}_1")).otherwise(F.col(f"{c}_0"))
    seen, left = other("seen"), other("left")
    loss = F.when(seen > 0, -F.log(seen + left * F.exp(-F.col("spelling")))).otherwise(F.col("spelling") - F.log(left))
    return words.groupBy("key").agg(F.sum(loss).alias("word_loss"))


def _measures(model: KneserNey, window: int):
    keys, p, *_ = model.levels[-1]
    model.levels[-1] = (keys, p.astype(np.float32), *_)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                words = Words(texts)
                data = words.data[:-8]
                start = words.starts_of(window)
                doc = np.repeat(np.arange(len(texts)), words.count)[start]
                h = mix(window_hashes(words.hashes(), start, window) + doc.astype(np.uint64))
                order = np.argsort(h)
                same = h[order[1:]] == h[order[:-1]]
                twice = start[np.unique(np.concatenate([order[1:][same], order[:-1][same]]))]
                hits = np.zeros(len(words.start) + 1, np.int64)
                hits[twice] += 1
                hits[twice + window] -= 1
                again = np.concatenate([[0], np.cumsum(np.cumsum(hits)[:-1] > 0)])
                copies = []
                for text in texts.cast(pa.large_binary()):
                    lines = [x for x in text.as_py().split(b"\n") if x.strip()]
                    copies.append(len(lines) - len(set(lines)))
                code_points = ((data & 0xC0) != 0x80) & (SYMBOLS[data] != 27)
                losses = _losses(model, words)
                gaps = words.totals(np.where(SYMBOLS[data] == 27, losses, 0))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(first, len(texts)) for c in ("doc_id", "lang", "key")),
                        *(pa.array(x, pa.int64()) for x in (words.count, words.totals(code_points), words.totals(_MARKS[data]), copies, np.diff(again[words.of]))),
                        pa.array(np.diff(words.limits), pa.int64()),
                        pa.array(gaps),
                        pa.array(words.totals(losses)),
                    ],
                    ["doc_id", "lang", "key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes", "gap_loss", "byte_loss"],
                )

    return run


def quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    fence: float = 3.0,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Counts, perplexity and verdict for each row of ``docs``.

    Columns: doc_id, n_words, word_chars (code points in words), n_symbols
    (characters of ``#*$%&|<>``), n_dup_lines (lines with a word that equal an
    earlier one), n_repeat_words (words in 5-word windows that the text has
    twice or more), base_failed (too few words or too many repeats), kept,
    lang and log_perplexity (a byte, over words and the white space between).

    A text is kept if it passes the base rules and its log perplexity is at
    most ``fence`` times the distance of the quartiles above the quartiles of
    its language; short texts vary more and get more room. The perplexity of
    its spelling alone has such a band above and below. That of words has no
    lower end, as a text with a near copy elsewhere is easy to predict. Null or empty text: zero counts, no
    perplexity, not kept. A null language is a language of its own. Repeated
    rows are judged alike; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    docs = docs.withColumn("key", F.xxhash64("text"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_bytes long, gap_loss double, byte_loss double"
    spelling = fit(docs)
    rows = docs.mapInArrow(_measures(spelling, 5), f"{fields}, {counts}").checkpoint()
    losses = word_losses(docs.select("key", "text"), spelling).join(rows.groupBy("key").agg(F.count("*").alias("copies")), "key")
    rows = rows.join(losses.select("key", (F.col("word_loss") / F.col("copies")).alias("word_loss")), "key", "left")
    loss = F.col("gap_loss") + F.coalesce("word_loss", F.lit(0.0))
    a_byte = lambda x: F.when(F.col("n_bytes") > 0, x / F.col("n_bytes"))
    rows = rows.withColumns({"log_perplexity": a_byte(loss), "log_spelling": a_byte(F.col("byte_loss"))}).checkpoint()
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = rows.withColumn("base_failed", base)
    quartiles = lambda c: F.percentile_approx(c, [0.25, 0.75], 10_000)
    bands = rows.where("not base_failed").groupBy(F.col("lang").alias("band_lang")).agg(quartiles("log_perplexity").alias("words"), quartiles("log_spelling").alias("letters"))
    judged = rows.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    room = lambda q: fence * (F.col(q)[1] - F.col(q)[0]) * F.sqrt(1 + 1000 / F.greatest("word_chars", F.lit(1)))
    spelled = F.col("log_spelling").between(F.col("letters")[0] - room("letters"), F.col("letters")[1] + room("letters"))
    inside = F.coalesce(spelled & (F.col("log_perplexity") <= F.col("words")[1] + room("words")), F.lit(False))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & inside).alias("kept"), "lang", "log_perplexity",
    )

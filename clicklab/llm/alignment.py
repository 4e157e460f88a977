"""Alignment of two tokenizers' tokens over the same texts.

Byte offsets at which tokens of both end cut a text into groups. Long texts are
cut into byte ranges that different tasks align. A range can't know where the
group at its start began or the one at its end will end, so it yields a
fragment: an open prefix, the closed groups between, and an open suffix.
Joining neighbours closes the group across their border. The join is
associative, so fragments of a document are joined in a tree of Spark tasks.

Tokenizers need more context than a range: tokens are made from the range and
the text around it up to the next place where no token of either can cross.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.llm.tables import small_side
from clicklab.llm.words import text_slices
from clicklab.session import work_dir

#: How a byte-level BPE cuts a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A single space between other signs: a token of either tokenizer may begin there, but none crosses it.
BORDER = re.compile(r"(?<=\S) (?=\S)")
#: Characters of a range, and how far around its ends a border is looked for.
RANGE, REACH = 250_000, 2_000


def byte_level_spellings(tokenizer_file: str) -> list[bytes]:
    """The bytes of each token of a byte-level BPE in JSON form, without its special tokens.

    Such files write printable Latin-1 bytes as themselves and the others, in order, as the characters from 256.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    with open(tokenizer_file, encoding="utf-8") as f:
        data = json.load(f)
    special = {t["id"] for t in data["added_tokens"]}
    tokens = sorted((i, t) for t, i in data["model"]["vocab"].items() if i not in special)
    return [bytes(byte[c] for c in t) for _, t in tokens]


def piece_spellings(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each SentencePiece id."""
    pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]


@dataclass
class Fragment:
    """The groups of a range. Without a common end in it (``cut``), all tokens are in the prefix."""

    exact: bool
    cut: bool
    n_a: int
    n_b: int
    n_groups: int
    prefix_a: list[int]
    prefix_b: list[int]
    groups: str
    links: list[int]
    suffix_a: list[int]
    suffix_b: list[int]


FRAGMENT = (
    "exact boolean, cut boolean, n_a long, n_b long, n_groups long, prefix_a array<int>, prefix_b array<int>, "
    "groups string, links array<long>, suffix_a array<int>, suffix_b array<int>"
)


def join(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    exact, n_a, n_b = x.exact and y.exact, x.n_a + y.n_a, x.n_b + y.n_b
    if not x.cut:
        return Fragment(exact, y.cut, n_a, n_b, y.n_groups, x.prefix_a + y.prefix_a, x.prefix_b + y.prefix_b, y.groups, y.links, y.suffix_a, y.suffix_b)
    a, b = x.suffix_a + y.prefix_a, x.suffix_b + y.prefix_b
    if not y.cut:
        return Fragment(exact, True, n_a, n_b, x.n_groups, x.prefix_a, x.prefix_b, x.groups, x.links, a, b)
    across = ",".join(map(str, a)) + "|" + ",".join(map(str, b))
    groups = ";".join(filter(None, (x.groups, across, y.groups)))
    return Fragment(exact, True, n_a, n_b, x.n_groups + y.n_groups + 1, x.prefix_a, x.prefix_b, groups, [*x.links, a[-1] << 32 | b[-1], *y.links], y.suffix_a, y.suffix_b)


def ranges(text: str, size: int, reach: int) -> Iterator[tuple[str, int, int]]:
    """Ranges of a text as (context, first byte, last byte): the range's own bytes within its context.

    Ranges have ``size`` characters; where no border is near, a range goes on to the next one.
    """
    start, border = 0, 0
    while border < len(text):
        end = border + size
        after = BORDER.search(text, end)
        stop = after.start() if after else len(text)
        near = [m.start() for m in BORDER.finditer(text, max(border + 1, end - reach), end + 1)] if stop - end <= reach else []
        following = near[-1] if near else stop
        end = min(end, len(text)) if near else stop
        context = text[start:stop]
        yield context, len(text[start:border].encode()), len(text[start:end].encode())
        start, border = following, end


class Aligner:
    """Fragments of many ranges at once, from the files of two tokenizers."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        spelled = byte_level_spellings(byte_file)
        self.bytes = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(spelled)}, special_tokens={})
        self.spelled = [pa.array(spelled, pa.binary()), pa.array(piece_spellings(self.pieces), pa.binary())]
        # Each id as text, followed by a comma or by the mark at the end of its part of a group.
        self.written = pa.array([f"{i}{mark}" for s, marks in zip(self.spelled, (",|", ",;")) for mark in marks for i in range(len(s))], pa.string())

    def __call__(self, texts: list[str], low: np.ndarray, high: np.ndarray, begins: np.ndarray) -> pa.RecordBatch:
        """The fragments of ranges from byte ``low`` to ``high`` of ``texts``, which all start with a space.

        Where ``begins``, a range is its document's first and its first group closed.
        """
        coded = [[self.bytes.encode_ordinary(t) for t in texts], self.pieces.encode([t[1:] for t in texts], num_threads=1)]
        whole = pa.array([t.encode() for t in texts], pa.binary())
        size = pc.binary_length(whole).to_numpy()
        base = np.cumsum(size) - size
        exact, tokens = np.ones(len(texts), bool), []
        for lists, spelled in zip(coded, self.spelled):
            ids = np.fromiter((i for x in lists for i in x), np.int64)
            limits = np.cumsum([0, *map(len, lists)])
            bytes_of = spelled.take(pa.array(ids))
            exact &= pc.equal(pc.binary_join(pa.ListArray.from_arrays(pa.array(limits, pa.int32()), bytes_of), b""), whole).to_numpy(zero_copy_only=False)
            tokens.append((ids, np.repeat(np.arange(len(texts)), np.diff(limits)), pc.binary_length(bytes_of).to_numpy()))
        parts = []
        for ids, text, length in tokens:
            use = exact[text]
            ids, text, length = ids[use], text[use], length[use]
            first = np.searchsorted(text, text)
            total = np.cumsum(length)
            end = total - (total[first] - length[first]) if len(ids) else total
            own = (end > low[text]) & (end <= high[text])
            parts.append((ids[own], text[own], end[own] + base[text[own]]))
        return self._fragments(parts, exact, begins)

    def _fragments(self, parts: list, exact: np.ndarray, begins: np.ndarray) -> pa.RecordBatch:
        (a, text_a, end_a), (b, text_b, end_b) = parts
        n = len(exact)
        common, at_a, at_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
        first = np.searchsorted(text_a[at_a], np.arange(n + 1))  # of the common ends, by range
        cut = begins | (np.diff(first) > 0)
        columns = {"exact": exact, "cut": cut, "n_a": np.bincount(text_a, minlength=n), "n_b": np.bincount(text_b, minlength=n)}
        inner = np.where(begins, first[:-1], np.minimum(first[:-1] + 1, first[1:]))  # the first closed group
        columns["n_groups"] = first[1:] - inner
        closed, open_ends = [], {}
        for name, ids, text, end in (("a", a, text_a, end_a), ("b", b, text_b, end_b)):
            group = np.searchsorted(common, end)
            suffix = (group == first[text + 1]) & cut[text]
            prefix = (group < inner[text]) | ((group == first[text + 1]) & ~cut[text])
            for kind, use in (("prefix", prefix), ("suffix", suffix)):
                limits = np.concatenate([[0], np.cumsum(np.bincount(text[use], minlength=n))]).astype(np.int32)
                open_ends[f"{kind}_{name}"] = pa.ListArray.from_arrays(pa.array(limits), pa.array(ids[use], pa.int32()))
            inside = ~prefix & ~suffix
            closed.append((ids[inside], text[inside], group[inside], np.isin(end[inside], common)))
        # Tokens of closed groups in the order of writing: by group, those of the first tokenizer ahead.
        ids, text, group, last = (np.concatenate(x) for x in zip(*closed))
        second = np.repeat([0, 1], [len(x[0]) for x in closed])
        order = np.argsort(2 * group + second, kind="stable")
        sizes = [len(s) for s in self.spelled]
        words = self.written.take(pa.array((ids + np.where(last, np.take(sizes, second), 0) + 2 * sizes[0] * second)[order]))
        limits = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))])
        written = pc.binary_join(pa.ListArray.from_arrays(pa.array(limits, pa.int32()), words), "")
        links = np.ones(len(common), bool)
        links[first[:-1][inner > first[:-1]]] = False
        pairs = (a[at_a] << 32 | b[at_b])[links]
        limits = np.concatenate([[0], np.cumsum(columns["n_groups"])]).astype(np.int32)
        found = {**{k: pa.array(v) for k, v in columns.items()}, **open_ends}
        found["groups"] = pc.utf8_rtrim(written, ";").cast(pa.string())
        found["links"] = pa.ListArray.from_arrays(pa.array(limits), pa.array(pairs))
        return pa.RecordBatch.from_pydict({name: found[name] for name in Fragment.__dataclass_fields__})


def _cut(size: int, reach: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                for k, (context, low, high) in enumerate(ranges(" " + text.as_py(), size, reach)):
                    yield pa.RecordBatch.from_pydict({"row": [row], "place": [k], "text": [context], "low": [low], "high": [high]})

    return run


def _align(byte_file: str, piece_file: str, keep: list[str]):
    """Fragments of whole texts, or of ranges if there are columns ``low``, ``high`` and ``place``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_file, piece_file)
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), 1 << 20):
                part = batch.slice(first, len(texts))
                own = texts.to_pylist()
                if "low" in batch.schema.names:
                    low, high, begins = part.column("low").to_numpy(), part.column("high").to_numpy(), part.column("place").to_numpy() == 0
                else:
                    own = [" " + t for t in own]
                    low, high, begins = np.zeros(len(own), np.int64), np.full(len(own), 1 << 62), np.ones(len(own), bool)
                found = aligner(own, low, high, begins)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *found.columns], [*keep, *found.schema.names])

    return run


def _join(table: pa.Table) -> pa.Table:
    """One fragment of the neighbours in a group."""
    table = table.sort_by("place")
    names = list(Fragment.__dataclass_fields__)
    whole = reduce(join, (Fragment(**r) for r in table.select(names).to_pylist()))
    keys = {"row": table.column("row")[:1], "place": pa.array([table.column("place")[0].as_py() // FAN], pa.int64())}
    values = {n: pa.array([v], table.schema.field(n).type) for n, v in zip(names, astuple(whole))}
    return pa.table(keys | values)


#: Neighbouring fragments that one task joins.
FAN = 16


def align(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text", size: int = RANGE, reach: int = REACH) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups, links) for each row of ``docs``.

    ``byte_file`` is a byte-level BPE in JSON form (A), ``piece_file`` a
    SentencePiece model (B); both read a space and the text. ``groups`` is
    written like ``a1,a2|b1;a3|b2,b3``. ``links`` has, for each group, the
    tokens of A and B that end together, as A's id times 2 ** 32 plus B's.

    A text that is null or empty, or whose tokens of either kind don't spell
    it exactly, has no tokens. Repeated rows and rows without an id are aligned
    like others; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    long_text = F.coalesce(F.length("text") > size, F.lit(False))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    short = docs.where(~long_text).mapInArrow(_align(byte_file, piece_file, ["doc_id"]), f"doc_id {id_type}, {FRAGMENT}")

    # Long texts are stored with a number for each row, which a repeated task must not change.
    folder = work_dir(spark, "ranges")
    docs.where(long_text).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    stored = spark.read.parquet(f"{folder}/texts")
    cut = stored.select("row", "text").mapInArrow(_cut(size, reach), "row long, place long, text string, low long, high long")
    tasks = 1 + (stored.agg(F.sum(F.length("text"))).first()[0] or 0) // (4 * size)
    fields = f"row long, place long, {FRAGMENT}"
    parts = cut.repartition(tasks, "row", "place").mapInArrow(_align(byte_file, piece_file, ["row", "place"]), fields)
    for level in range(100):
        parts.write.parquet(f"{folder}/{level}")
        parts = spark.read.parquet(f"{folder}/{level}")
        if not parts.where("place > 0").limit(1).count():
            break
        parts = parts.groupBy("row", F.expr(f"place div {FAN}")).applyInArrow(_join, fields)
    whole = stored.select("row", "doc_id").join(parts, "row").select(short.columns)
    fine = lambda c, other: F.when(F.col("exact"), F.col(c)).otherwise(other).alias(c)
    none = F.array().cast("array<long>")
    return short.unionByName(whole).select("doc_id", *[fine(c, F.lit(0)) for c in ("n_a", "n_b", "n_groups")], fine("groups", F.lit("")), fine("links", none))


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best and count_sum instead of its ``links``.

    A pair's count says how many links of all rows have it. ``count_sum`` adds
    the counts of a row's links; ``n_best`` counts its links whose B token has
    no more frequent partner. A row without links has zeros.
    """
    spark = aligned.sparkSession
    folder = work_dir(spark, "links")
    aligned.write.parquet(folder)
    stored = spark.read.parquet(folder).withColumn("row", F.monotonically_increasing_id())
    each = stored.select("row", F.explode("links").alias("link"))
    counts = each.groupBy("link").agg(F.count("*").alias("n")).withColumn("b", F.col("link").bitwiseAND((1 << 32) - 1))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    pairs = small_side(counts.join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best")))
    sums = each.join(pairs, "link").groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    return stored.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])

"""SentencePiece encoding by a relational lattice, and decoding.

Documents lie in blocks. Each block names its distinct words; each distinct
word of the corpus is segmented once: its substrings of bounded length are
joined to the piece table, the matches are the edges of the word's lattice,
and a fold over the edges by their end keeps the best way to each position,
for many words at a time. The segmentations then go back to the blocks that
have the word. Texts and segmentations move between tasks in compressed tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklab.llm.blocks import text_bytes
from clicklab.session import checkpoint_root

#: A run of letters, digits or other signs with the space before it, up to this length; a space or line feed alone.
WORD = re.compile(r" ?(?:[^\W\d_]{1,48}|\d{1,48}|(?:[^\w \n]|_){1,48})| |\n")
BYTE_COST = 25.0
#: Text of the corpus for each task that builds lattices of its distinct words.
LATTICE_BYTES = 4 << 20


def piece_table(model_file: str) -> list[tuple[str, int, float]]:
    """(piece, id, log probability) of all pieces that stand for text, with a plain space for the space mark.

    A unigram model has log probabilities. A BPE model has merge ranks
    instead; as pieces follow Zipf's law by rank, one over the rank serves as
    their probability.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    ids = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in ids]
    if all(s == int(s) for s in scores):
        scores = [-float(np.log((1 - s) * np.log(n))) for s in scores]
    return [(model.id_to_piece(i).replace("▁", " "), i, s) for i, s in zip(ids, scores)]


def spellings(model_file: str) -> pa.Array:
    """The bytes that each piece id stands for."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    spelled = [b""] * model.get_piece_size()
    for piece, i, _ in piece_table(model_file):
        spelled[i] = piece.encode()
    for i in range(len(spelled)):
        if model.is_byte(i):
            spelled[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
    return pa.array(spelled, pa.binary())


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(column: pa.ChunkedArray) -> Iterator[pa.Table]:
    for packed in column:
        yield pa.ipc.open_stream(packed.as_buffer()).read_all()


def _by_block(table: pa.Table, blocks: np.ndarray) -> pa.Table:
    """A row for each block that ``blocks`` names, with its rows of ``table``."""
    order = np.argsort(blocks, kind="stable")
    found, first = np.unique(blocks[order], return_index=True)
    parts = [_packed(table.take(pa.array(rows))) for rows in np.split(order, first[1:])] if len(found) else []
    return pa.table({"block": pa.array(found, pa.int32()), "packed": pa.array(parts, pa.binary())})


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _by_block(pa.Table.from_batches([batch]).select(["doc_id", "text"]), batch.column("block").to_numpy()).to_batches()


def _words(texts: pa.Table) -> pa.Table:
    found = set()
    for part in _unpacked(texts.column("packed")):
        for text in part.column("text"):
            if text.as_py():
                found.update(WORD.findall(" " + text.as_py()))
    words = sorted(found)
    return pa.table({"block": pa.array([texts.column("block")[0].as_py()] * len(words), pa.int32()), "word": pa.array(words, pa.string())})


def _spell(spelled: pa.Array):
    """The pieces of a block's texts from those of its words, which spell the words."""

    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        known = {}
        for part in _unpacked(words.column("packed")):
            lists = part.column("pieces").combine_chunks()
            ids = lists.flatten()
            limits = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            names = pc.binary_join(pa.ListArray.from_arrays(pa.array(limits, pa.int32()), spelled.take(ids)), b"").cast(pa.string())
            flat, ends = ids.to_numpy().tobytes(), (4 * limits).tolist()
            known.update(zip(names.to_pylist(), (flat[a:b] for a, b in zip(ends[:-1], ends[1:]))))
        done = []
        for part in _unpacked(texts.column("packed")):
            coded = [b"".join(map(known.__getitem__, WORD.findall(" " + t.as_py()))) if t.as_py() else b"" for t in part.column("text")]
            limits = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(limits), pa.array(np.frombuffer(b"".join(coded), np.int32)))
            done.append(pa.table({"doc_id": part.column("doc_id"), "pieces": pieces}))
        return pa.concat_tables(done)

    return run


def lattice(words: DataFrame, spark: SparkSession, model_file: str) -> DataFrame:
    """The edges of the lattice of each row of ``words``: its substrings that are pieces, and all its characters.

    ``n`` numbers the words; the edge of a word's first character has the word
    too. A character without a piece has no id. Other columns stay.
    """
    table = [p for p in piece_table(model_file) if WORD.fullmatch(p[0])]
    longest = max(len(p) for p, _, _ in table)
    pieces = F.broadcast(spark.createDataFrame(table, "piece string, id int, score double"))  # bounded by the model
    numbered = words.withColumn("n", F.monotonically_increasing_id())
    starts = numbered.select("*", F.explode(F.expr("sequence(0, length(word) - 1)")).alias("start"))
    spans = starts.select("*", F.explode(F.expr(f"sequence(start + 1, least(start + {longest}, length(word)))")).alias("end"))
    edges = spans.withColumn("piece", F.expr("substr(word, start + 1, end - start)")).join(pieces, "piece", "left").where("id is not null or end = start + 1")
    score = F.coalesce("score", -BYTE_COST * F.octet_length("piece"))
    return edges.withColumns({"score": score, "word": F.when(F.col("end") == 1, F.col("word"))}).drop("piece")


def best_ways(edges: pa.Table, byte0: int) -> pa.Table:
    """(word, pieces): the most probable way through the lattice of each word; of equal ones that with the longer last piece."""
    named = edges.filter(pc.is_valid(edges.column("word"))).sort_by("n")
    words = named.column("word").combine_chunks()
    row = np.searchsorted(named.column("n").to_numpy(), edges.column("n").to_numpy())
    start, end, score = (edges.column(c).to_numpy() for c in ("start", "end", "score"))
    ids = edges.column("id").fill_null(-1).to_numpy()
    ids = np.where(ids < 0, -end, ids)  # the place of a character that is spelled in bytes
    width = int(end.max(initial=0)) + 1
    best = np.full((len(words), width), -np.inf)
    best[:, 0] = 0
    edge = np.zeros((len(words), width), np.int64)
    span = end.astype(np.int64) * width + start
    order = np.argsort(span, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(span[order])) + 1) if len(order) else []:
        a, b, at = start[own[0]], end[own[0]], row[own]  # a word has at most one edge from a to b
        total = best[at, a] + score[own]
        better = total > best[at, b]
        best[at[better], b], edge[at[better], b] = total[better], own[better]
    place, left, steps = pc.utf8_length(words).to_numpy().copy(), np.arange(len(words)), []
    while len(left):
        last = edge[left, place[left]]
        steps.append((left, ids[last]))
        place[left] = start[last]
        left = left[place[left] > 0]
    of, found = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (list(zip(*steps[::-1])) or ((), ())))
    order = np.argsort(of, kind="stable")
    of, found = of[order], found[order]
    unknown = np.flatnonzero(found < 0)
    in_bytes = [words[of[k]].as_py()[-found[k] - 1].encode() for k in unknown.tolist()]
    size = np.ones(len(found), np.int64)
    size[unknown] = [len(b) for b in in_bytes]
    out = np.repeat(found, size)
    out[out < 0] = byte0 + np.frombuffer(b"".join(in_bytes), np.uint8).astype(np.int64)
    limits = np.concatenate([[0], np.cumsum(np.bincount(of, size, len(words)))])
    return pa.table({"word": words, "pieces": pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(out, pa.int32()))})


def _first_byte(model_file: str) -> int:
    return sentencepiece.SentencePieceProcessor(model_file=model_file).piece_to_id("<0x00>")


def segment(words: DataFrame, spark: SparkSession, model_file: str, parts: int = 8) -> DataFrame:
    """(word, pieces) for each of the distinct ``words``: its most probable pieces.

    A character without a piece is spelled in bytes.
    """
    byte0 = _first_byte(model_file)
    dealt = words.select("word", _part(parts)).repartition(parts, "part")
    return lattice(dealt, spark, model_file).groupBy("part").applyInArrow(lambda edges: best_ways(edges, byte0), "word string, pieces array<int>")


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(parts)).cast("int").alias("part")


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 32 << 20) -> DataFrame:
    """(doc_id, pieces) for each row of ``docs``: the ids of its pieces.

    As SentencePiece does, a text begins with a space that decoding removes.
    No piece crosses a space but at its start, a line feed, the border between
    letters, digits and other signs, or the 48th sign of a longer run. Null and empty texts have no pieces. Repeated rows and
    rows without an id are encoded like others; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    total = text_bytes(docs)
    blocks = max(1, -(-total // block_bytes))
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int"))
    texts = docs.mapInArrow(_pack_texts, "block int, packed binary")
    parts = 1 + total // LATTICE_BYTES
    words = texts.groupBy("block").applyInArrow(_words, "block int, word string").select("block", "word", _part(parts)).repartition(parts, "part")
    # With a block for each word, both sides of the next step read the same columns, so the words are shuffled once.
    distinct = words.groupBy(F.col("part").alias("part"), "word").agg(F.min("block").alias("block"))
    byte0 = _first_byte(model_file)

    def send(edges: pa.Table, words: pa.Table) -> pa.Table:
        ways = best_ways(edges, byte0)
        at = pc.index_in(words.column("word"), ways.column("word").combine_chunks())
        return _by_block(ways.select(["pieces"]).take(at), words.column("block").to_numpy())

    spelled = lattice(distinct, docs.sparkSession, model_file).groupBy("part").cogroup(words.groupBy("part")).applyInArrow(send, "block int, packed binary")
    fields = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, pieces array<int>"
    return texts.groupBy("block").cogroup(spelled.groupBy("block")).applyInArrow(_spell(spellings(model_file)), fields)


def decode(coded: DataFrame, model_file: str, pieces_col: str = "pieces") -> DataFrame:
    """``coded`` with a column ``text`` that its pieces spell; a null list gives a null text."""
    table = spellings(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                lists = part.column(pieces_col)
                limits = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()]).astype(np.int32)
                whole = pc.binary_join(pa.ListArray.from_arrays(pa.array(limits), table.take(lists.flatten())), b"")
                texts = [t[1:].decode(errors="replace") for t in whole.to_pylist()]
                column = pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "text"])

    coded = coded.drop("text")
    return coded.mapInArrow(run, T.StructType([*coded.schema.fields, T.StructField("text", T.StringType())]))

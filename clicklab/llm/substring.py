"""Removal of passages that an earlier document has already.

Documents lie in blocks by id range. Each block sends the hashes of its word
windows to hash shards, which tell every block the windows that some earlier
block has too. The block then compiles phrases of its recurring passages into
Aho-Corasick automata, streams all its documents through them to locate every
occurrence, and checks each window around a find. A passage that very many documents share
reaches a shard once for each block and not for each document.
"""

from __future__ import annotations

from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklab.llm.blocks import by_id_range, text_bytes
from clicklab.llm.words import Words, text_slices, window_hashes

#: Phrases of one automaton; about a kilobyte of memory each.
AUTOMATON_PHRASES = 50_000


def _window_shards(size: int, bits: int):
    """The distinct window hashes of a block, cut by their first ``bits`` bits.

    Only the last seven bytes of a hash are sent; the shard implies the first.
    """

    def run(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        found = [np.zeros(0, np.uint64)]
        if block >= 0:
            for _, texts in text_slices(table.column("text")):
                words = Words(texts)
                found.append(window_hashes(words.hashes(), words.starts_of(size), size))
        hashes = np.unique(np.concatenate(found))
        shards = (hashes >> np.uint64(64 - bits)).astype(np.int64)
        first = np.flatnonzero(np.diff(shards, prepend=-1))
        low = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :7])
        parts = [low[a:b].tobytes() for a, b in zip(first, [*first[1:], len(hashes)])]
        return pa.table({"shard": pa.array(shards[first], pa.int32()), "block": pa.array([block] * len(first), pa.int32()), "hashes": pa.array(parts, pa.binary())})

    return run


def _seen_before(bits: int):
    """For each block the hashes of a shard that an earlier block has."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        shard, blocks = table.column("shard")[0].as_py(), table.column("block").to_pylist()
        parts = [np.frombuffer(x, np.uint8).reshape(-1, 7) for x in table.column("hashes").to_pylist()]
        full = np.empty((sum(map(len, parts)), 8), np.uint8)
        full[:, :7] = np.concatenate(parts)
        full[:, 7] = shard >> (bits - 8)
        hashes = full.view("<u8").ravel()
        order = np.argsort(hashes, kind="stable")
        again = np.zeros(len(hashes), bool)
        again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        limits = np.cumsum([0, *map(len, parts)])
        out = [(b, hashes[x:y][again[x:y]].tobytes()) for b, x, y in zip(blocks, limits[:-1], limits[1:]) if again[x:y].any()]
        return pa.table({"block": pa.array([b for b, _ in out], pa.int32()), "hashes": pa.array([h for _, h in out], pa.binary())})

    return run


def _recurring(ids: np.ndarray, doc: np.ndarray, hashes: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of a block that recur: sorted hashes, a place of each, and the id of its first owner.

    The owner is the smallest possible id if it lies in an earlier block.
    ``doc`` has the document of each window; ``ids`` rises.
    """
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = hashes[1:] != hashes[:-1]
    limits = np.flatnonzero(new)
    first, last = order[limits[:-1]], order[limits[1:] - 1]
    distinct, owner = hashes[limits[:-1]], ids[doc[first]]
    earlier = np.isin(distinct, seen)
    use = earlier | (owner < ids[doc[last]])
    return distinct[use], first[use], np.where(earlier, np.iinfo(np.int64).min, owner)[use]


def _phrases(at: np.ndarray, size: int) -> np.ndarray:
    """Word positions of phrases of half a window, of which each window from ``at`` holds a whole one."""
    step = (size + 1) // 2
    at = np.sort(at)
    begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    count = (np.diff(np.append(begins, len(at))) + step - 2) // step + 1
    return np.repeat(at[begins], count) + step * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))


def _spelled(hashes: np.ndarray, used: np.ndarray) -> tuple[str, int]:
    """The words as one string of equally many letters each, and that number.

    An automaton node looks its next letter up in a list, so words are spelled
    in a small alphabet, with letters of its own for each place. Words outside
    ``used``, the word positions of phrases, share one spelling.
    """
    known = np.unique(hashes[used])
    number = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    number = np.where(known[number] == hashes, number + 1, 0)
    width = max(1, -(-len(known).bit_length() // 5))
    letters = np.empty((len(hashes), width), np.uint16)
    for k in range(width):
        letters[:, k] = ((number >> (5 * k)) & 31) + 32 * k + 1
    return letters.tobytes().decode("utf-16-le"), width


def _locate(size: int, at_once: int, as_is: bool):
    def run(docs: pa.Table, seen: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64())})
        docs = docs.sort_by("doc_id")
        text = docs.column("text").combine_chunks()
        (_, texts), *more = text_slices(text, 1 << 62)
        words = Words(texts)
        gone = np.zeros(len(words.start), bool)
        if docs.column("block")[0].as_py() >= 0:
            ids, step = docs.column("doc_id").to_numpy(), (size + 1) // 2
            before = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in seen.column("hashes").to_pylist())])
            spellings, starts = words.hashes(), words.starts_of(size)
            windows = window_hashes(spellings, starts, size)
            doc = np.repeat(np.arange(len(ids)), words.count)[starts]
            known, place, owner = _recurring(ids, doc, windows, before)
            phrases = _phrases(starts[place], size)
            if len(phrases):
                spelled, width = _spelled(spellings, np.unique((phrases[:, None] + np.arange(step)).ravel()))
            near = np.zeros(len(words.start) + 2 * size, np.int64)  # shifted by size, as a find may be in the first words
            for k in range(0, len(phrases), at_once):
                automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
                for p in phrases[k : k + at_once].tolist():
                    automaton.add_word(spelled[p * width : (p + step) * width])
                automaton.make_automaton()
                for a, b in zip(words.of[:-1].tolist(), words.of[1:].tolist()):
                    if b - a >= size and (ends := [e for e, _ in automaton.iter(spelled[a * width : b * width])]):
                        end = (np.array(ends) + 1) // width + a
                        near[end] += 1
                        near[end + size - step + 1] -= 1
            found = np.flatnonzero(np.cumsum(near)[starts + size] > 0)
            if len(found):
                same = np.minimum(np.searchsorted(known, windows[found]), len(known) - 1)
                found = found[(known[same] == windows[found]) & (owner[same] < ids[doc[found]])]
                hits = np.zeros(len(words.start) + 1, np.int64)
                hits[starts[found]] += 1
                np.subtract.at(hits, starts[found] + size, 1)
                gone = np.cumsum(hits)[:-1] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.of])
        kept = []
        for a, b, n, value in zip(words.of[:-1], words.of[1:], removed, texts.cast(pa.large_binary())):
            value = value.as_py()
            if n:
                value = b" ".join(compress(value.split(), (~gone[a:b]).tolist()))
            elif not as_is:
                value = b" ".join(value.split())
            kept.append(value)
        out = docs.drop_columns(["block", "text"])
        for name, values in (("n_words", pa.array(words.count, pa.int64())), ("n_removed", pa.array(removed, pa.int64())), ("kept_text", pa.array(kept, pa.binary()).cast(pa.string()))):
            out = out.append_column(name, values)
        return out

    return run


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 13,
    block_bytes: int = 8 << 20,
    phrases: int = AUTOMATON_PHRASES,
    with_row: bool = False,
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for each row of ``docs``.

    A word goes if a window of ``size`` consecutive words covers it whose word
    sequence also begins in a document with a smaller id; windows are judged
    on the input. ``kept_text`` has the other words, joined by one space.
    ``with_row`` adds the other columns as a struct ``row``, which keeps them
    apart whatever their names, and leaves the white space of texts that lose
    no word as it is.

    Null or empty text: no words, an empty ``kept_text``. Texts shorter than
    ``size`` words stay whole. Rows that share an id never remove each other's
    words. Rows without an id stay whole and remove nothing.
    """
    columns = [F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")]
    if with_row:
        columns.append(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)], F.lit(1).alias("__row")).alias("row"))
    docs = docs.select(*columns)
    total = text_bytes(docs)
    bits = max(8, (total // block_bytes).bit_length())
    docs = by_id_range(docs, "doc_id", max(1, -(-total // block_bytes)), F.col("text"))
    shards = docs.groupBy("block").applyInArrow(_window_shards(size, bits), "shard int, block int, hashes binary")
    seen = shards.groupBy("shard").applyInArrow(_seen_before(bits), "block int, hashes binary")
    fields = [f for f in docs.schema if f.name not in ("block", "text")]
    fields += [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())]
    return docs.groupBy("block").cogroup(seen.groupBy("block")).applyInArrow(_locate(size, phrases, with_row), T.StructType(fields))

"""Words, word windows and their hashes for whole Arrow batches of texts.

A word is a run of bytes other than the six ASCII white-space characters, so
word limits can be found on the UTF-8 bytes without decoding them. All steps
work on arrays over a slice of documents; slices are cut by text size, so
memory stays bounded however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Byte tables for ``Words``: A-Z to a-z; the same with ASCII marks as white space.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTERS = LOWER.copy()
LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 32
#: Keeps the first n bytes of a little-endian 8-byte load.
_FIRST = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = (h ^ (h >> _HALF)) * _STEP
    h = (h ^ (h >> _HALF)) * _STEP
    return h ^ (h >> _HALF)


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) slices of at most ``limit`` bytes, or of one longer text; nulls become empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    ends = _offsets(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


class Words:
    """The words of a slice of texts.

    ``start`` and ``end`` are byte positions in ``data``; ``of`` has, for n
    texts, n + 1 positions in the word arrays, so text i has the words from
    ``of[i]`` up to ``of[i + 1]``. ``table`` changes bytes before words are cut.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray | None = None) -> None:
        at = _offsets(texts)
        body = texts.buffers()[2]
        raw = np.frombuffer(body, np.uint8)[at[0] : at[-1]] if body is not None else np.zeros(0, np.uint8)
        self.limits = at - at[0]
        self.data = np.zeros(len(raw) + 8, np.uint8)  # a load of 8 bytes may begin at the last byte
        self.data[: len(raw)] = raw if table is None else table[raw]
        word = ~_SPACE[self.data[: len(raw)]]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        filled = np.flatnonzero(np.diff(self.limits))
        begins, ends = self.limits[filled], self.limits[filled + 1] - 1
        first[begins], last[ends] = word[begins], word[ends]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.of = np.searchsorted(self.start, self.limits)
        self.count = np.diff(self.of)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.data, self.start, self.end)

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """For each text the sum of ``flags``, which has a value for each byte."""
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[self.limits])

    def starts_of(self, size: int) -> np.ndarray:
        """Positions at which a window of ``size`` words begins that lies in one text."""
        left = np.repeat(self.of[1:], self.count) - np.arange(len(self.start))
        return np.flatnonzero(left >= size)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; ``data`` has 8 spare bytes at its end."""
    loads = np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))
    size = end - start
    h = size.astype(np.uint64) * _ODD
    longer, at = np.arange(len(start)), 0
    while len(longer):
        part = loads[start[longer] + at] & _FIRST[np.minimum(size[longer] - at, 8)]
        h[longer] = mix((h[longer] ^ part) * _ODD)
        at += 8
        longer = longer[size[longer] > at]
    return h


def window_hashes(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` words from each position in ``at``."""
    if not len(at):
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h *= _STEP
        h += words[k : k + n]
    return mix(h[at] + np.uint64(size))


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``size``-word shingles: (hashes, limits), sorted within a text.

    A text with fewer words has its whole word sequence as its only shingle;
    a text without words has none.
    """
    h = words.hashes()
    full = np.maximum(words.count - size + 1, 0)
    n = np.where((full == 0) & (words.count > 0), 1, full)
    limits = np.concatenate([[0], np.cumsum(n)])
    out = np.empty(limits[-1], np.uint64)
    inside = np.repeat(full > 0, n)
    out[inside] = window_hashes(h, words.starts_of(size), size)
    for few in range(1, size):
        short = np.flatnonzero(words.count == few)
        out[limits[short]] = window_hashes(h, words.of[short], few)
    for a, b in zip(limits[:-1].tolist(), limits[1:].tolist()):
        if b - a > 1:
            out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[limits[:-1][n > 0]] = True
    return out[new], np.concatenate([[0], np.cumsum(new)])[limits]

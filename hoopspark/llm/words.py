"""Vectorized word and window hashes over Arrow text columns.

A chunk of documents is one byte array; words, windows and their 64-bit hashes
come from a few numpy passes over it, never from a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text bytes handled at a time. A longer document is a chunk of its own.
CHUNK_BYTES = 1 << 20

#: ASCII white space separates words; every other byte belongs to one.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    steps = np.full((2, n), base, np.uint64)
    steps[1] = pow(base, -1, 1 << 64)
    steps[:, :1] = 1
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


_cached_powers = lru_cache(maxsize=4)(_powers)


def _powers_for(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= CHUNK_BYTES:
        up, down = _cached_powers(base, CHUNK_BYTES)
        return up[:n], down[:n]
    return _powers(base, n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BYTE_BASE) -> np.ndarray:
    """Hash of ``values[start:end]`` for every range: equal ranges have equal hashes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers_for(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Chunk:
    """Texts of a few documents side by side, with the place of every word.

    With a ``table``, words are read from the bytes as it maps them.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray | None = None):
        texts = texts.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.raw = data[bounds[0] : bounds[-1]]
        self.data = self.raw if table is None else table[self.raw]
        #: Byte offsets of the documents; one more than documents.
        self.bounds = bounds - bounds[0]
        inside = ~IS_SPACE[self.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = self.bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        first[edges] |= inside[edges]
        last[edges - 1] |= inside[edges - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        #: Index of each document's first word; one more than documents.
        self.firsts = np.searchsorted(self.starts, self.bounds)
        #: The document each word belongs to.
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.firsts))

    def word_hashes(self, table: np.ndarray | None = None) -> np.ndarray:
        """A hash per word, of its bytes as ``table`` maps them."""
        return range_hashes(self.data if table is None else table[self.data], self.starts, self.ends)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive word hashes."""
    starts = np.arange(max(0, len(words) - length + 1))
    one, two = (range_hashes(words, starts, starts + length, base) for base in _WORD_BASES)
    return mix(one ^ (two << np.uint64(1)))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def chunks(batch: pa.RecordBatch, text: str, table: np.ndarray | None = None) -> Iterator[tuple[pa.RecordBatch, Chunk]]:
    """Split a batch so that each part holds about ``CHUNK_BYTES`` of text at most."""
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + CHUNK_BYTES, side="right")) - 1)
        yield batch.slice(at, to - at), Chunk(column.slice(at, to - at), table)
        at = to

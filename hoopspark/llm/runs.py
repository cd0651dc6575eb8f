"""Periodic runs: stretches of words in which a short sequence repeats at once, four times or more."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopspark.llm.words import chunks

#: Words that a run has at least, and how often its period fits in it.
SHORTEST, REPEATS = 6, 4


def _blocks(names: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array of every text, one after another, and the places in it of all aligned blocks that occur again.

    ``names`` are hashes of the words of all texts and ``firsts`` the bounds of the texts. Suffixes
    are sorted by their first 1, 2, 4 and more words until no text can hold runs for longer
    blocks. Each sort goes on only where suffixes are still equal, so it costs little in ordinary
    text. At ``length`` words, a block that starts at ``at`` stands at ``[low, high)`` in the
    suffix array. Returns ``length, at, low, high`` for each length.
    """
    n, sizes = len(names), np.diff(firsts)
    texts = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(n) - firsts[texts]
    order = np.argsort(names)
    suffixes = order[np.argsort(texts[order].astype(np.min_scalar_type(len(sizes))), kind="stable")]
    keys = (names[suffixes], texts[suffixes])
    slots, found, length = np.arange(n), [], 1
    rank = np.empty(n, np.int64)
    while len(slots):
        new = np.ones(len(slots), bool)
        new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
        group = np.cumsum(new) - 1
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(slots)))
        low = slots[starts][group]
        rank[suffixes[slots]] = low
        live = (counts > 1)[group]
        slots, low, high = slots[live], low[live], (low + counts[group])[live]
        at = suffixes[slots]
        aligned = (inside[at] % length == 0) & (inside[at] + length <= sizes[texts[at]])
        found.append((length, at[aligned], low[aligned], high[aligned]))
        # A block longer than twice the longest period finds nothing that shorter ones don't.
        if not len(slots) or length * REPEATS >= 2 * sizes.max():
            break
        following = at + length
        keys = low * (n + 1) + np.where(inside[at] + length < sizes[texts[at]], 1 + rank[np.minimum(following, n - 1)], 0)
        resorted = np.argsort(keys)
        suffixes[slots], keys = at[resorted], (keys[resorted],)
        length *= 2
    return suffixes, found


class WaveletTree:
    """Order statistics of any stretch of an array of small numbers."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.ones = []
        for bit in range(self.bits - 1, -1, -1):
            set_here = (values >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(set_here, dtype=np.int32)]).astype(np.int32))
            values = np.concatenate([values[~set_here], values[set_here]])

    def smaller(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many of ``values[low:high]`` are below ``bound``, for many stretches at once."""
        total = np.zeros(len(low), np.int32)
        for bit, ones in zip(range(self.bits - 1, -1, -1), self.ones):
            right = (bound >> bit & 1).astype(bool)
            low_ones, high_ones = ones[low], ones[high]
            total += np.where(right, (high - low) - (high_ones - low_ones), 0)
            zeros = len(ones) - 1 - ones[-1]
            low, high = np.where(right, zeros + low_ones, low - low_ones), np.where(right, zeros + high_ones, high - high_ones)
        return total

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The ``n``-th smallest of ``values[low:high]``, from 0, for many stretches at once."""
        value = np.zeros(len(low), np.int32)
        for bit, ones in zip(range(self.bits - 1, -1, -1), self.ones):
            low_ones, high_ones = ones[low], ones[high]
            left = (high - low) - (high_ones - low_ones)
            right = n >= left
            value |= right.astype(np.int32) << bit
            n = np.where(right, n - left, n)
            zeros = len(ones) - 1 - ones[-1]
            low, high = np.where(right, zeros + low_ones, low - low_ones), np.where(right, zeros + high_ones, high - high_ones)
        return value


def _periods(names: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``at, period``: places inside all runs, with the period of each.

    A run of period ``q`` holds an aligned block of ``length`` words, the power of two from ``q`` to
    below ``2 * q``, and the same block ``q`` words before or after it. As the block is no shorter
    than the period, the same words can't stand nearer. So the nearest occurrence on either side
    of every block, if it is at most ``length`` and more than half of that away, gives all periods.
    """
    suffixes, blocks = _blocks(names, firsts)
    origin = np.repeat(firsts[:-1], np.diff(firsts))
    tree = WaveletTree((suffixes - origin[suffixes]).astype(np.int32))
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length, at, low, high in blocks:
        low, high, local = low.astype(np.int32), high.astype(np.int32), (at - origin[at]).astype(np.int32)
        rank = tree.smaller(low, high, local)
        for side in (1, -1):
            other = rank + side
            has = (other >= 0) & (other < high - low)
            distance = np.abs(tree.nth(low[has], high[has], other[has]) - local[has])
            near = (distance <= length) & (2 * distance > length)
            places.append(np.minimum(at[has], at[has] + side * distance)[near])
            periods.append(distance[near])
    return np.concatenate(places), np.concatenate(periods)


def find_runs(names: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """``text, start, length, period`` of every run, ascending.

    ``names`` are the word hashes of all texts and ``firsts`` the bounds of the texts.
    """
    at, period = _periods(names, firsts)
    text = np.searchsorted(firsts, at, side="right") - 1
    order = np.lexsort((at, period, text))
    at, period, text = at[order], period[order], text[order]
    edges = np.flatnonzero(np.diff(text) | np.diff(period)) + 1
    found = [np.zeros((0, 4), np.int64)]
    for places in np.split(np.arange(len(at)), edges) if len(at) else []:
        q, doc = period[places[0]], text[places[0]]
        words = names[firsts[doc] : firsts[doc + 1]]
        # Where the word ``q`` places on is the same; a run is a stretch of them with one of the places found.
        same = np.concatenate([[False], words[q:] == words[:-q], [False]])
        bounds = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        bounds = bounds[np.unique(np.searchsorted(bounds[:, 0], at[places] - firsts[doc], side="right") - 1)]
        lengths = bounds[:, 1] - bounds[:, 0] + q
        long = lengths >= max(SHORTEST, REPEATS * q)
        found.append(np.stack([np.full(long.sum(), doc), bounds[long, 0], lengths[long], np.full(long.sum(), q)], axis=1))
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document, and its words without the repeats.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are what stands between
    ASCII white space. A run is a stretch whose words recur after ``period`` words, the smallest
    such number; it has six words or more, holds its period four times or more, and no word
    beside it continues it. Returns one row per row of ``docs``: ``doc_id``, ``runs`` (an array of
    ``start, length, period``, ascending; empty if there are none) and ``text``, the words joined by
    single spaces, of each run only those that no run repeats. A null or blank text has no words.
    """
    columns = [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, chunk in chunks(batch, "text"):
                runs = find_runs(chunk.word_hashes(), chunk.firsts)
                change = np.zeros(len(chunk.starts) + 1, np.int64)
                first = chunk.firsts[runs[:, 0]] + runs[:, 1]
                np.add.at(change, first + runs[:, 3], 1)
                np.add.at(change, first + runs[:, 2], -1)
                kept = np.cumsum(change)[:-1] == 0
                texts = []
                for lo, hi, begin, end in zip(chunk.firsts, chunk.firsts[1:], chunk.bounds, chunk.bounds[1:]):
                    words = chunk.data[begin:end].tobytes().split()
                    if not kept[lo:hi].all():
                        words = [words[i] for i in np.flatnonzero(kept[lo:hi])]
                    texts.append(b" ".join(words))
                values = pa.StructArray.from_arrays([pa.array(c) for c in runs.T[1:]], fields=[pa.field(*c) for c in columns])
                lists = pa.ListArray.from_arrays(np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1)).astype(np.int32), values)
                yield pa.record_batch([part.column(0), lists, pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "text"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, schema)

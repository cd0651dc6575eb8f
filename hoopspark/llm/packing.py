"""Harmonic packing of tokenized documents into training sequences."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from hoopspark.llm.storage import stored

#: Words whose ids a worker remembers at least; it may hold twice as many for a while.
CACHED_WORDS = 400_000


def cut_lengths(n: int, capacity: int, slack: int = 16) -> list[int]:
    """Cut ``n`` tokens into pieces of which ``capacity // length`` fill a sequence almost fully.

    A piece may leave ``slack`` tokens of padding at most; otherwise the largest
    whole share of the capacity below it is cut off first.
    """
    lengths = [capacity] * (n // capacity)
    n %= capacity
    while n:
        places = capacity // n
        if capacity - places * n <= slack * places:
            lengths.append(n)
            break
        lengths.append(capacity // (places + 1))
        n -= lengths[-1]
    return lengths


class WordTokenizer:
    """Ids of whole texts, for tokenizers that lower case and treat the words between white space one by one."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _missing(self, words: set[str]) -> set[str]:
        """The words without ids, after a look at those put aside."""
        new = words.difference(self.known)
        self.known.update((word, self.older[word]) for word in new if word in self.older)
        return new.difference(self.known)

    def _learn(self, words: set[str]) -> None:
        """Find the ids of new words; a full stop or comma after a Latin letter is a token of its own."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        words = self._missing(words)
        marked = [word for word in words if word[-1:] in (".", ",") and word[-2:-1].isalpha() and word[-2] < "\u0250"]
        new = list(self._missing(words.difference(marked).union((word[:-1] for word in marked), ".,")))
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            ids = np.array(list(chain.from_iterable(found)), "<u4").tobytes()
            ends = [4 * n for n in accumulate(map(len, found))]
            self.known.update(zip(part, (ids[lo:hi] for lo, hi in zip([0, *ends], ends))))
        self.known.update((word, self.known[word[:-1]] + self.known[word[-1]]) for word in marked)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The little-endian 32-bit ids of each text."""
        words = []
        for text in texts:
            if "<|" not in text:  # names of special tokens depend on letter case
                text = text.replace("Σ", "σ").lower()
            words.append(text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" "))
        self._learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, text)) for text in words]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, with the words it has learned."""
    return WordTokenizer(definition)


def _pieces(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece; ``worker`` and ``nth`` number the pieces of a class (``places``) within a task."""
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, places int, worker int, nth long"
    names = [field.split()[0] for field in schema.split(", ")]
    end = np.array([end_id], "<u4").tobytes()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        tokenizer, worker, seen = _tokenizer(definition), TaskContext.get().partitionId(), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for doc, ids in zip(part.column(0).to_pylist(), tokenizer.encode([t or "" for t in part.column(1).to_pylist()])):
                    ids += end
                    start = 0
                    for length in cut_lengths(len(ids) // 4, capacity):
                        places = capacity // length
                        nth = seen[places] = seen.get(places, -1) + 1
                        checksum = zlib.crc32(ids[4 * start : 4 * (start + length)])
                        rows.append((doc, start, length, checksum, len(ids) // 4, places, worker, nth))
                        start += length
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.int32()] * 2 + [pa.int64()])]
                yield pa.record_batch(columns, names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, schema)


def _join_remainders(capacity: int):
    def first_fit(rests: pd.DataFrame) -> pd.DataFrame:
        """Put the unfilled sequences, one per class at most, together: largest first, each where it fits."""
        used: list[int] = []
        ids: list[int] = []
        placed = []
        for row in rests.sort_values(["used", "sequence_id"], ascending=[False, True]).itertuples():
            at = next((i for i, n in enumerate(used) if n + row.used <= capacity), len(used))
            if at == len(used):
                used.append(0)
                ids.append(row.sequence_id)
            placed.append((row.sequence_id, ids[at], used[at]))
            used[at] += row.used
        return pd.DataFrame(placed, columns=["sequence_id", "into", "shift"])

    return first_fit


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens or fewer.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty, and every document ends
    with ``end_id``. The tokenizer file is read on the driver and sent along; it must
    lower case, drop white space and never join words across it.

    A piece of a length between ``capacity / (k + 1)`` and ``capacity / k`` belongs to class
    ``k``, and a sequence takes exactly ``k`` pieces of one class. Documents are cut so that
    such sequences are nearly full. Each task numbers its own pieces; a running count per
    class and task then gives every piece its sequence, without any search for room. Only
    the last sequence of a class can be short, and those few are put together.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` (its place among the
    document's ids), ``ids_crc32`` of those ids, ``doc_tokens``, ``sequence_id`` and ``offset``.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    pieces = stored(_pieces(docs, definition, end_id, capacity))
    by_class = Window.partitionBy("places").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("places", "worker").agg(F.count("*").alias("n"))
    counts = counts.select("places", "worker", F.coalesce(F.sum("n").over(by_class), F.lit(0)).alias("before"))
    sequence = F.floor((F.col("before") + F.col("nth")) / F.col("places")) * (capacity + 1) + F.col("places")
    numbered = pieces.join(counts, ["places", "worker"]).withColumn("sequence_id", sequence.cast("long"))
    inside = Window.partitionBy("sequence_id").orderBy("worker", "nth")
    placed = stored(
        numbered.withColumn("offset", F.sum("length").over(inside) - F.col("length"))
        .withColumn("nth_here", F.row_number().over(inside)).drop("before", "worker", "nth")
    )
    rests = placed.groupBy("sequence_id").agg(
        F.max("nth_here").alias("n"), F.max("places").alias("places"), F.sum("length").alias("used")
    ).where("n < places").select("sequence_id", "used")
    # At most one short sequence for each of the classes, of which there are no more than tokens in a sequence.
    moved = rests.groupBy().applyInPandas(_join_remainders(capacity), "sequence_id long, into long, shift long")
    return placed.join(F.broadcast(moved), "sequence_id", "left").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).cast("long").alias("offset"),
    )

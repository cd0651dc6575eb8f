"""Removal of long passages that repeat across documents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopspark.llm.storage import stored
from hoopspark.llm.words import Chunk, chunks, range_hashes, sliding_min, window_hashes


def _levels(window: int, shortest: int = 10) -> list[int]:
    """Lengths that double up to ``window``, such as 12, 25, 50."""
    lengths = [window]
    while lengths[0] // 2 >= shortest:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def _lists(rows: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    """One list of values for each of ``n`` rows; ``rows`` must ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), pa.array(values))


def _anchors(chunk: Chunk, window: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of the chunk, the smallest hash among its runs of ``length`` words; and where windows stand in one document."""
    least = sliding_min(window_hashes(chunk.word_hashes(), length), window - length + 1)
    return least.view(np.int64), chunk.rows[: len(least)] == chunk.rows[len(chunk.rows) - len(least) :]


def _candidates(texts: DataFrame, window: int, length: int, shorter: int | None) -> DataFrame:
    """``doc_id, same, anchors``: the anchors of ``length`` words of each document.

    With ``shorter``, only of windows whose anchor of that length is in ``anchors``.
    ``same`` is equal for documents with the same words.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, chunk in chunks(batch, "text"):
                least, live = _anchors(chunk, window, length)
                if shorter:
                    known = part.column(2).flatten().to_numpy(zero_copy_only=False)
                    live = live & np.isin(_anchors(chunk, window, shorter)[0], known)
                rows, least = chunk.rows[: len(least)][live], least[live]
                order = np.lexsort((least, rows))
                rows, least = rows[order], least[order]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (least[1:] != least[:-1])
                same = range_hashes(chunk.word_hashes(), chunk.firsts[:-1], chunk.firsts[1:]).view(np.int64)
                columns = [part.column(0), pa.array(same), pa.array(np.diff(chunk.firsts)), _lists(rows[new], least[new], part.num_rows)]
                yield pa.record_batch(columns, names=["doc_id", "same", "n_words", "anchors"])

    return texts.mapInArrow(compute, "doc_id long, same long, n_words long, anchors array<long>")


def _repeated(candidates: DataFrame) -> DataFrame:
    """``doc_id, anchors`` with only the anchors that stand in more than one document."""
    each = candidates.select("doc_id", F.explode("anchors").alias("anchor"))
    # Stored, so that the join shuffles both sides anew and Spark can split anchors that very many documents share.
    shared = stored(each.groupBy("anchor").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi").select("anchor"))
    return each.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))


def _places(texts: DataFrame, window: int, shorter: int) -> DataFrame:
    """``words, doc_id, place``: hash and first word of every window that is still a candidate."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, chunk in chunks(batch, "text"):
                least, live = _anchors(chunk, window, shorter)
                live &= np.isin(least, part.column(2).flatten().to_numpy(zero_copy_only=False))
                at = np.flatnonzero(live)
                found = window_hashes(chunk.word_hashes(), window)[at].view(np.int64)
                rows = chunk.rows[at]
                columns = [pa.array(found), part.column(0).take(pa.array(rows)), pa.array((at - chunk.firsts[rows]).astype(np.int32))]
                yield pa.record_batch(columns, names=["words", "doc_id", "place"])

    return texts.mapInArrow(compute, "words long, doc_id long, place int")


def _cut(texts: DataFrame, window: int) -> DataFrame:
    """Remove the words covered by the windows that start at ``places``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, chunk in chunks(batch, "text"):
                places = part.column(2)
                starts = places.flatten().to_numpy() + np.repeat(chunk.firsts[:-1], places.value_lengths().to_numpy())
                change = np.zeros(len(chunk.starts) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + window, -1)
                gone = np.cumsum(change)[:-1] > 0
                # A word goes with the white space after it.
                nexts = np.append(chunk.starts[1:], len(chunk.data))
                nexts = np.minimum(nexts, chunk.bounds[chunk.rows + 1])
                edges = np.zeros(len(chunk.data) + 1, np.int8)
                np.add.at(edges, chunk.starts[gone], 1)
                np.add.at(edges, nexts[gone], -1)
                kept = np.cumsum(edges[:-1]) == 0
                texts = [chunk.data[lo:hi][kept[lo:hi]].tobytes().decode() for lo, hi in zip(chunk.bounds, chunk.bounds[1:])]
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[chunk.firsts])
                yield pa.record_batch([part.column(0), pa.array(texts, pa.string()), pa.array(removed)], names=["doc_id", "text", "n_removed"])

    return texts.mapInArrow(compute, "doc_id long, text string, n_removed long")


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Documents that lose words because a smaller ``doc_id`` has the same passage.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A word goes
    if any ``window`` consecutive words that cover it also stand in a document
    with a smaller ``doc_id``. Returns ``doc_id, text, n_removed`` with what is left,
    for changed documents only. Null texts and texts shorter than a window never
    change. A ``doc_id`` names one document; repeated rows of it get one result.

    Works level by level: a window can only repeat if a shorter run inside it
    does. Each window stands for its run with the smallest hash, so equal windows
    choose the same one and neighbours share theirs, which thins the first level
    to a few hundredths of the words. Runs found in one document alone drop out;
    the windows around the others go on at twice the length. Documents equal word
    for word are settled first and count once.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    lengths = _levels(window)
    marked = stored(_candidates(texts, window, lengths[0], None))
    firsts = marked.groupBy("same", "n_words").agg(F.min("doc_id").alias("first"))
    marked = marked.join(firsts, ["same", "n_words"])
    copies = marked.where((F.col("doc_id") > F.col("first")) & (F.col("n_words") >= window))
    copies = copies.select("doc_id", F.lit("").alias("text"), F.col("n_words").alias("n_removed"))

    live = stored(texts.join(_repeated(marked.where("doc_id = first")), "doc_id"))
    for shorter, length in zip(lengths, lengths[1:-1]):
        longer = _repeated(_candidates(live, window, length, shorter))
        live = stored(live.drop("anchors").join(longer, "doc_id"))
    places = stored(_places(live, window, lengths[-2]))
    # Stored, so that the join reads it by a shuffle of its own and Spark can split passages that very many documents share.
    origin = stored(places.groupBy("words").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi"))
    later = places.join(origin, "words").where("doc_id > lo")
    later = later.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    cut = _cut(live.select("doc_id", "text").join(later, "doc_id"), window)
    return cut.union(copies).dropDuplicates(["doc_id"])


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """All documents with all columns, without the repeated passages; documents left without words go."""
    cut = repeated_passages(docs, window).alias("cut")
    joined = docs.alias("whole").join(cut, "doc_id", "left").where(r"cut.text IS NULL OR cut.text RLIKE '[^ \\t-\\r]'")
    text = F.coalesce("cut.text", "whole.text").alias("text")
    return joined.select(*(text if c == "text" else F.col(f"whole.`{c}`") for c in docs.columns))


def word_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, sha256``: number of words, and digest of the words joined by single spaces."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [(t.as_py() or "").encode().split() for t in batch.column(1)]
            digests = [hashlib.sha256(b" ".join(w)).hexdigest() for w in words]
            yield pa.record_batch([batch.column(0), pa.array([len(w) for w in words]), pa.array(digests, pa.string())], names=["doc_id", "n_words", "sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, n_words long, sha256 string")

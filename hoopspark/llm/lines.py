"""Quality rules on repetition, within a document and across the documents of a host."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopspark.llm.expressions import document_id
from hoopspark.llm.storage import broadcast_if_small, stored
from hoopspark.llm.words import Chunk, chunks, mix, range_hashes, window_hashes

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Lines that differ only in letter case or digits count as the same line.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256)], np.uint8)

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _found_before(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its row has it more than once, and whether it has it at an earlier place."""
    keys = mix(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    equal = np.zeros(len(keys) + 1, bool)
    equal[1:-1] = keys[order][1:] == keys[order][:-1]
    often, later = np.zeros((2, len(keys)), bool)
    often[order], later[order] = equal[1:] | equal[:-1], equal[:-1]
    return often, later


def _measure(chunk: Chunk, n: int) -> list[pa.Array]:
    """The measures of each document, its text hash, and the hash and words of its lines."""

    def per_row(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=n)

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[chunk.bounds])

    words = chunk.word_hashes()
    inside = np.zeros(len(chunk.data) + 1, np.int8)
    inside[chunk.starts] += 1
    inside[chunk.ends] -= 1
    characters = (np.cumsum(inside[:-1]) > 0) & (chunk.data & 0xC0 != 0x80)

    triples = window_hashes(words, 3)
    rows = chunk.rows[: len(triples)]
    whole = np.flatnonzero(rows == chunk.rows[len(chunk.rows) - len(triples) :])
    often, _ = _found_before(triples[whole], rows[whole])
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[whole[often] + i] = True

    # A line starts after a newline or with its document.
    cuts = np.union1d(np.flatnonzero(chunk.data == 10) + 1, chunk.bounds)
    line_of = np.searchsorted(cuts, chunk.starts, side="right") - 1
    first = np.flatnonzero(np.diff(line_of, prepend=-1))
    last = np.append(first[1:], len(words)).astype(np.int64)
    lines, line_rows = line_of[first], chunk.rows[first]
    ends = cuts[lines + 1]
    ends = ends - (chunk.data[ends - 1] == 10)
    _, later = _found_before(range_hashes(chunk.data, cuts[lines], ends), line_rows)
    keys = range_hashes(chunk.word_hashes(FOLDED), first, last)

    offsets = pa.array(np.searchsorted(line_rows, np.arange(n + 1)), pa.int32())
    return [
        pa.array(per_row(chunk.rows)), pa.array(per_text(characters)), pa.array(per_text(SYMBOLS[chunk.data])),
        pa.array(per_row(line_rows[later])), pa.array(per_row(chunk.rows[covered])),
        pa.array(range_hashes(words, chunk.firsts[:-1], chunk.firsts[1:]).view(np.int64)),
        pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64))),
        pa.ListArray.from_arrays(offsets, pa.array((last - first).astype(np.int32))),
        pa.ListArray.from_arrays(offsets, pa.array((lines - np.searchsorted(cuts, chunk.bounds[line_rows])).astype(np.int32))),
    ]


def _measured(docs: DataFrame, host: str) -> DataFrame:
    schema = f"doc_id long, host string, {MEASURES}, same long, keys array<long>, sizes array<int>, numbers array<int>"
    names = [field.split()[0] for field in schema.split(", ")]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, chunk in chunks(batch, "text"):
                yield pa.record_batch([part.column(0), part.column(1), *_measure(chunk, part.num_rows)], names=names)

    columns = F.col("doc_id").cast("long"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text"
    return docs.select(*columns).mapInArrow(compute, schema)


def line_quality(
    docs: DataFrame,
    host: str = "source",
    least_documents: int = 10,
    share: float = 0.005,
    most_documents: int = 50,
    least_left: float = 0.3,
    least_words: int = 50,
    most_repeated: float = 0.5,
) -> DataFrame:
    """Measure every document and judge it by repetition, its own and that of its lines on its host.

    ``docs`` needs ``doc_id``, ``text`` and the ``host`` column; a null host is a host
    of its own. Lines are compared without regard to letter case, digits and spacing.
    A line is boilerplate if more than ``least_documents`` documents and more than
    ``share`` of the host's documents have it, and on a host of any size if more than
    ``most_documents`` have it; documents with equal words count once.
    It stays in the document with the smallest ``doc_id``, so no text is lost from all.

    Returns one row per input row: ``doc_id``, the measures ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words``, ``base_failed`` (under ``least_words`` words, or more than
    ``most_repeated`` of them in repeated three-word runs), ``kept`` (not failed, and
    ``least_left`` of the words are left without boilerplate), ``n_boilerplate`` words and
    ``boilerplate``, the numbers of those lines from 0. A null text has no words and fails.
    A ``doc_id`` names one document; repeated rows of it get equal results.
    """
    measured = stored(_measured(docs, host))
    sizes = measured.groupBy("host", "same").agg(F.lit(1).alias("one")).groupBy("host").agg(F.count("*").alias("n"))
    limits = sizes.select("host", F.greatest(F.lit(least_documents), F.least(F.lit(most_documents), F.floor(F.col("n") * share))).cast("int").alias("most"))
    # Broadcast, so that a host with very many documents is not gathered in one task.
    lines = measured.join(broadcast_if_small(limits), "host").select(
        "doc_id", "host", "same", "most", F.explode(F.arrays_zip("keys", "sizes", "numbers")).alias("line")
    ).select("doc_id", "same", "most", F.xxhash64("host", "line.keys").alias("key"), "line.sizes", "line.numbers")
    once = lines.groupBy("key", "same").agg(F.min("doc_id").alias("first"), F.max("most").alias("most"))
    counted = once.groupBy("key").agg(F.count("*").alias("n"), F.min("first").alias("first"), F.max("most").alias("most"))
    common = counted.where("n > most").select("key", "first")
    # As a set, so that the lines of a document whose row is repeated count once.
    gone = lines.join(common, "key").where("doc_id > first").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("numbers", "sizes"))).alias("gone"))
    gone = gone.select(
        "doc_id", F.aggregate("gone.sizes", F.lit(0).cast("long"), lambda total, size: total + size).alias("n_boilerplate"),
        F.col("gone.numbers").alias("boilerplate"),
    )
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("n_boilerplate", F.lit(0))
    measures = [field.split()[0] for field in MEASURES.split(", ")]
    return measured.select("doc_id", *measures).join(gone, "doc_id", "left").select(
        "doc_id", *measures, failed.alias("base_failed"), (~failed & (left >= least_left * F.col("n_words"))).alias("kept"),
        F.coalesce("n_boilerplate", F.lit(0)).alias("n_boilerplate"), "boilerplate",
    )


def apply_line_quality(docs: DataFrame, **options) -> DataFrame:
    """Keep the documents that pass, with all their columns and without their boilerplate lines.

    A row without a ``doc_id`` gets one made from its text.
    """
    docs = docs.withColumn("doc_id", document_id())
    passed = line_quality(docs, **options).where("kept").select("doc_id", "boilerplate").dropDuplicates(["doc_id"]).alias("passed")
    left = F.expr("array_join(filter(split(whole.text, '\\n'), (line, i) -> NOT array_contains(passed.boilerplate, i)), '\\n')")
    text = F.when(F.col("passed.boilerplate").isNull(), F.col("whole.text")).otherwise(left).alias("text")
    return docs.alias("whole").join(passed, "doc_id").select(*(text if c == "text" else F.col(f"whole.`{c}`") for c in docs.columns))

"""Compressed files of token ids, in the order of the documents."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoopspark.llm import rans
from hoopspark.llm.wordids import word_ids

#: Text bytes that are tokenized at a time; a longer document is handled alone.
TEXT_BYTES = 1 << 22
#: Ids after which a group ends; a group holds whole documents.
GROUP_IDS = 1 << 22

BLOCK = pa.struct([("words", pa.binary()), ("checkpoints", pa.binary()), ("states", pa.binary()), ("checksum", pa.int64())])
GROUP = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("n_ids", pa.int64()), ("steps", pa.int32()), ("bits", pa.int32()), ("symbols", pa.binary()), ("shares", pa.binary()),
    ("blocks", pa.list_(BLOCK)),
])
GROUP_COLUMNS = (
    "part int, before long, doc_ids array<long>, doc_tokens array<long>, n_ids long, steps int, bits int, symbols binary, "
    "shares binary, blocks array<struct<words: binary, checkpoints: binary, states: binary, checksum: long>>"
)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``TEXT_BYTES`` of text each."""
    sizes = np.array([0 if text is None else text for text in pc.binary_length(batch.column(1)).to_pylist()], np.int64)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_BYTES)) + 1
    for start, end in zip([0, *edges], [*edges, batch.num_rows]):
        yield batch.slice(start, end - start)


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Tokenize all documents and write their ids to the new folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text
    is a document with nothing but ``end_id``, which closes every document. Documents stand in
    ascending ``doc_id``, those without one first, repeated rows as often as they occur.
    The tokenizer must drop white space and never join words across it.

    The folder holds Parquet files. A row is a group of documents with about ``GROUP_IDS`` ids:
    one frequency table, counted over these ids, and blocks that are coded with it
    independently of each other. A task needs memory for one group, however many documents
    it has, and nothing is computed twice.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, before = word_ids(definition), 0
        doc_ids, sizes, ids = [], [], []

        def group() -> pa.RecordBatch:
            row = {"part": TaskContext.get().partitionId(), "before": before, "doc_ids": doc_ids, "doc_tokens": sizes}
            return pa.RecordBatch.from_pylist([row | rans.encode(np.concatenate(ids))], GROUP)

        for batch in batches:
            for part in _parts(batch):
                found, counts = tokenizer.encode(part.column(1))
                ids.append(np.insert(found, np.cumsum(counts), end_id))
                doc_ids += part.column(0).to_pylist()
                sizes += (counts + 1).tolist()
                if sum(map(len, ids)) >= GROUP_IDS:
                    yield group()
                    before += sum(sizes)
                    doc_ids, sizes, ids = [], [], []
        if doc_ids:
            yield group()

    # Spark samples the sort keys on the driver, so these must not hold whole texts.
    ordered = docs.select(F.col("doc_id").cast("long"), "text").orderBy("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(compute, GROUP_COLUMNS).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents in a folder that ``write_token_ids`` has made.

    Returns ``doc_id``, ``start`` (the ids of all documents before it) and ``ids``, little-endian
    numbers of 32 bits. Groups are decoded in parallel; a damaged block is an error.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids, sizes = rans.decode(row).astype("<u4", copy=False), np.array(row["doc_tokens"])
                ends = np.cumsum(sizes)
                column = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes), [None, pa.py_buffer(np.concatenate([[0], 4 * ends])), pa.py_buffer(ids)]
                )
                columns = [pa.array([row["part"]] * len(sizes), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + ends - sizes)]
                yield pa.record_batch([*columns, column.cast(pa.binary())], names=["part", "doc_id", "start", "ids"])

    groups = spark.read.schema(GROUP_COLUMNS).parquet(path)
    docs = groups.mapInArrow(compute, "part int, doc_id long, start long, ids binary")
    # One row per file.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = groups.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return docs.join(F.broadcast(parts), "part").select("doc_id", (F.col("first") + F.col("start")).alias("start"), "ids")

"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopspark.llm.components import connected_components
from hoopspark.llm.expressions import document_id
from hoopspark.llm.storage import stored

BITS = 64
#: Reference fingerprints of the pivot tables: alternating runs of 1 to 32 bits, which are 32 bits apart from each other.
PIVOTS = np.array([sum(1 << i for i in range(BITS) if (i // run) % 2) for run in (1, 2, 4, 8, 16, 32)], np.uint64)
#: Fingerprints in one bucket that are compared with each other; larger buckets are linked through shared neighbours.
BUCKET_SIZE = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority bits over the hashes of all ``shingle``-word runs; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fp`` of every document; ``fp`` holds the 64 bits as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fp long")


def _links_in_bucket(members: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the members within ``distance`` bits of each other: one less than members at most."""
    table = np.bitwise_count(members[:, None] ^ PIVOTS).astype(np.int8)
    label = np.arange(len(members))
    pairs = []
    for at in range(0, len(members), 256):
        # By the triangle inequality, members whose distances to any pivot differ by more can't be close.
        near = np.ones((len(table[at : at + 256]), len(members) - at), bool)
        for column in table.T:
            near &= np.abs(column[at : at + 256, None] - column[at:]) <= distance
        i, j = np.nonzero(near)
        i, j = i[i < j] + at, j[i < j] + at
        close = np.bitwise_count(members[i] ^ members[j]) <= distance
        pairs.append((i[close], j[close]))
    i, j = (np.concatenate(side) for side in zip(*pairs))
    while True:
        least = np.minimum(label[i], label[j])
        moved = label.copy()
        np.minimum.at(moved, i, least)
        np.minimum.at(moved, j, least)
        moved = moved[moved]
        if (moved == label).all():
            linked = label != np.arange(len(members))
            return members[linked], members[label[linked]]
        label = moved


def links(fps: DataFrame, distance: int, blocks: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` bits of each other.

    Cut into ``blocks`` parts, two such fingerprints agree in ``blocks - distance``
    of them at least, so each choice of that many parts is a bucket key. Within a
    bucket, pivot distance tables rule out most pairs and the survivors are
    verified. A bucket gives a spanning forest, not all its pairs.
    """
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(parts, blocks - distance)]
    keyed = fps.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in masks))).alias("part", "bits"))
    shared = stored(keyed.groupBy("part", "bits").agg(F.count("*").alias("n")).where("n > 1"))
    keyed = keyed.join(shared, ["part", "bits"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_links_in_bucket(bucket.values.to_numpy().view(np.uint64), distance) for bucket in batch.column(0)]
            if found:
                a, b = (pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found))
                yield pa.record_batch([a, b], names=["a", "b"])

    small = keyed.where(F.col("n") <= BUCKET_SIZE).groupBy("part", "bits").agg(F.collect_list("fp").alias("members"))
    compared = small.select("members").mapInArrow(compare, "a long, b long")

    # Two fingerprints are within 2 * r bits exactly if flipping r bits or fewer of each can give the same one.
    flips = [sum(1 << bit for bit in chosen) for r in range(distance // 2 + 1) for chosen in combinations(range(BITS), r)]
    flips = F.array(*(F.lit(int(np.uint64(f).astype(np.int64))) for f in flips))
    crowded = keyed.where(F.col("n") > BUCKET_SIZE).select("fp").distinct()
    spots = crowded.select("fp", F.explode(F.transform(flips, lambda f: f.bitwiseXOR(F.col("fp")))).alias("spot"))
    met = spots.groupBy("spot").agg(F.min("fp").alias("b"), F.max("fp").alias("last")).where("b < last").drop("last")
    through = spots.join(met, "spot").select(F.col("fp").alias("a"), "b")
    return compared.union(through).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, blocks: int = 7) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``distance`` bits or fewer.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` in reach. White space separates
    words and A-Z count as lower case. Null, empty and blank texts have the
    fingerprint zero and are linked like any other; a text shorter than a
    shingle is one shingle. ``distance`` must be even. More ``blocks`` than
    7 make smaller buckets for corpora of billions of documents.
    """
    if distance % 2 or not 0 <= distance < blocks:
        raise ValueError("distance must be even and below blocks")
    marked = stored(fingerprints(docs, shingle))
    fps = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = connected_components(links(fps.select("fp"), distance, blocks))
    rooted = fps.join(roots, fps.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(least, "root").select("fp", "component_id")
    return marked.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group, with all its columns.

    A ``doc_id`` names one document; of repeated rows of it, one stays. A row without
    a ``doc_id`` gets one made from its text, so it stays unless it is a copy.
    """
    docs = docs.withColumn("doc_id", document_id())
    firsts = near_duplicates(docs, **options).where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])

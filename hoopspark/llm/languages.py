"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopspark.llm.storage import stored
from hoopspark.llm.words import Chunk, chunks

#: Hash buckets of the byte n-grams, and their lengths.
BUCKETS = 4096
LENGTHS = (2, 3, 4)

#: Letters in lower case; ASCII characters that aren't letters become spaces.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)


@dataclass
class LanguageModel:
    """Unit centroids with the language and the smallest accepted cosine of each."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    nearest: np.ndarray


def _counts(chunk: Chunk) -> np.ndarray:
    """How often each document has the n-grams of each bucket."""
    n = len(chunk.bounds) - 1
    data = FOLDED[chunk.data]
    rows = np.repeat(np.arange(n), np.diff(chunk.bounds))
    counts = np.zeros(n * BUCKETS, np.int64)
    gram = data
    for length in range(2, max(LENGTHS) + 1):
        gram = gram[:-1] * np.uint32(256) + data[length - 1 :] if len(gram) else gram
        inside = rows[: len(gram)] == rows[len(rows) - len(gram) :]
        # Runs of spaces say nothing about the language.
        inside &= (gram & 0xFFFF) != 0x2020
        if length in LENGTHS:
            bucket = ((gram[inside] + np.uint32(length)) * np.uint32(0x9E3779B1)) >> np.uint32(20)
            counts += np.bincount(rows[: len(gram)][inside] * BUCKETS + bucket, minlength=len(counts))
    return counts.reshape(n, BUCKETS)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit vectors of damped counts times inverse document frequencies."""
    vectors = np.log1p(counts).astype(np.float32) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _padded(text: str = "text") -> Column:
    """The text between spaces, so that its first and last letters show as such."""
    return F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")).alias("text")


def fit_languages(docs: DataFrame, per_language: int = 400, clusters: int = 3, tolerance: float = 0.5) -> LanguageModel:
    """Learn centroids from ``text`` and ``lang`` of ``docs``; rows with a null in either are left out.

    Fits on a sample of about ``per_language`` documents of each language (all, if there
    are fewer), chosen by a hash of the text. Each language's vectors are clustered around
    ``clusters`` centroids. A centroid accepts cosines down to ``tolerance`` times the lowest
    of its own documents.
    """
    known = docs.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    share = known.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sample = stored(known.join(F.broadcast(share), "lang").where(place < F.col("share")).select("lang", _padded()))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for part, chunk in chunks(batch, "text"):
                found += (_counts(chunk) > 0).sum(axis=0)
                n += part.num_rows
        yield pa.record_batch([pa.array([n]), pa.array([found.tolist()])], names=["n", "found"])

    parts = sample.mapInArrow(frequencies, "n long, found array<long>").collect()
    n, found = sum(p.n for p in parts), np.sum([p.found for p in parts] or [[0] * BUCKETS], axis=0)
    weights = (np.log((1 + n) / (1 + found)) + 1).astype(np.float32)

    def cluster(texts: pd.DataFrame) -> pd.DataFrame:
        vectors = _vectors(_counts(Chunk(pa.array(texts["text"].sort_values(), pa.string()))), weights)
        # Start from the documents that are farthest from the centroids so far.
        centroids = vectors.mean(axis=0, keepdims=True)
        for _ in range(min(clusters, len(vectors)) - 1):
            centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
        for _ in range(10):
            own = (vectors @ centroids.T).argmax(axis=1)
            centroids = np.stack([vectors[own == k].mean(axis=0) if (own == k).any() else c for k, c in enumerate(centroids)])
            centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
        cosines = vectors @ centroids.T
        own = cosines.argmax(axis=1)
        lowest = [float(cosines[own == k, k].min(initial=1.0)) for k in range(len(centroids))]
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": list(centroids), "lowest": lowest})

    rows = sample.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<float>, lowest double").collect()
    rows.sort(key=lambda r: (r.lang, r.centroid))
    return LanguageModel(
        weights, np.array([r.centroid for r in rows], np.float32).reshape(-1, BUCKETS),
        [r.lang for r in rows], np.array([r.lowest for r in rows]) * tolerance,
    )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each whole text by the nearest centroid.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``lang_pred``, ``score`` (the cosine) and ``accepted``, which is
    false for texts too far from all centroids, such as those in an unknown language.
    Null texts and texts without a letter are ``und`` with score 0, and so is every
    text if the model knows no language. Of centroids equally near, the first
    language in the alphabet wins.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, chunk in chunks(batch, "text"):
                cosines = _vectors(_counts(chunk), model.weights) @ model.centroids.T
                best = cosines.argmax(axis=1)
                score = cosines[np.arange(len(best)), best].clip(0, 1).astype(float)
                known = part.column(2).to_numpy(zero_copy_only=False)
                languages = [model.languages[b] if k else "und" for b, k in zip(best, known)]
                columns = [part.column(0), pa.array(languages), pa.array(score * known), pa.array(known & (score >= model.nearest[best]))]
                yield pa.record_batch(columns, names=["doc_id", "lang_pred", "score", "accepted"])

    if not model.languages:
        return docs.select(F.col("doc_id").cast("long"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long"), _padded(), has_letter.alias("has_letter"))
    return texts.mapInArrow(compute, "doc_id long, lang_pred string, score double, accepted boolean")

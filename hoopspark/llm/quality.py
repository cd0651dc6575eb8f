"""Quality and toxicity of documents, learned from few labels by two classifiers that teach each other."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopspark.llm.storage import stored
from hoopspark.llm.words import Chunk, chunks

TARGETS = ("quality", "toxic")
#: The two classifiers of each target.
PUPILS = ("content", "metadata")

#: ASCII letters in lower case and digits make up words, with everything beyond ASCII; the rest is space.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint8)
KINDS = [np.isin(np.arange(256), list(kind)) for kind in (range(65, 91), range(48, 58), b"!#$%&*|<>{}[]\\^~", b"\n")]
#: Buckets for the names of sources and languages.
NAMES = 64
#: Newton steps of a fit.
STEPS = 8
#: Metadata that are numbers; the others are zeros and ones.
NUMBERS = 4 + len(KINDS)


def _content(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every distinct word of each document."""
    words = chunk.word_hashes().view(np.int64)
    order = np.lexsort((words, chunk.rows))
    rows, words = chunk.rows[order], words[order]
    new = np.ones(len(words), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (words[1:] != words[:-1])
    return rows[new], words[new]


def _metadata(chunk: Chunk, distinct: np.ndarray, source: pa.Array, lang: pa.Array) -> np.ndarray:
    """Length, shares of character kinds, share of distinct words, source and language of each document."""
    n = len(chunk.bounds) - 1
    size = np.diff(chunk.bounds)
    out = np.zeros((n, NUMBERS + 2 * NAMES), np.float32)
    words = np.diff(chunk.firsts)
    out[:, 0] = np.log1p(size) / 10
    out[:, 1] = np.bincount(distinct, minlength=n) / np.maximum(words, 1)
    out[:, 2] = words / np.maximum(size, 1)
    out[:, 3] = words < 50
    for i, kind in enumerate(KINDS):
        out[:, 4 + i] = np.diff(np.concatenate([[0], np.cumsum(kind[chunk.raw])])[chunk.bounds]) / np.maximum(size, 1)
    for i, names in enumerate((source, lang)):
        buckets = [zlib.crc32((name or "").encode()) % NAMES for name in names.to_pylist()]
        out[np.arange(n), NUMBERS + i * NAMES + np.array(buckets, int)] = 1
    return out


def _slopes(x: np.ndarray, y: np.ndarray, w: np.ndarray, shares: tuple[float, float] = (1, 1)) -> np.ndarray:
    """Slope of the log-likelihood in the first column, its curvature in the others; sums over the rows.

    ``shares`` says how much a row of class 0 and of class 1 counts.
    """
    p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    counts = np.asarray(shares, float)[y]
    return np.column_stack([x.T @ (counts * (y - p)).astype(x.dtype), (x * (counts * p * (1 - p)).astype(x.dtype)[:, None]).T @ x])


def _newton_step(w: np.ndarray, sums: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-2
    return w + np.linalg.solve(sums[:, 1:] + np.diag(penalty), sums[:, 0] - penalty * w)


def _with_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x), x.dtype)])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression with the intercept last, by Newton's method."""
    x = _with_intercept(x.astype(np.float64))
    w = np.zeros(x.shape[1])
    for _ in range(STEPS):
        w = _newton_step(w, _slopes(x, y, w), ridge)
    return w


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


@dataclass
class TargetModel:
    """Both classifiers of one target, and how their calibrated votes are combined."""

    words: np.ndarray
    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def presence(self, rows: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        """Which of the model's words each document has."""
        out = np.zeros((n, len(self.words)), np.float32)
        if len(self.words):
            at = np.searchsorted(self.words, words).clip(max=len(self.words) - 1)
            known = self.words[at] == words
            out[rows[known], at[known]] = 1
        return out

    def score(self, rows: np.ndarray, words: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        votes = np.column_stack([_logit(self.presence(rows, words, len(metadata)), self.content), _logit(metadata, self.metadata)])
        return 1 / (1 + np.exp(-_logit(votes, self.combined)))


def _telling_words(rows: np.ndarray, words: np.ndarray, y: np.ndarray, most: int) -> np.ndarray:
    """The words whose share of documents differs most significantly between the classes."""
    known, ids = np.unique(words, return_inverse=True)
    with_word = np.bincount(ids, minlength=len(known))
    positive = np.bincount(ids, weights=y[rows], minlength=len(known))
    n, n1 = len(y), y.sum()
    share = with_word / max(n, 1)
    spread = np.sqrt(share * (1 - share) * (1 / max(n1, 1) + 1 / max(n - n1, 1))) + 1e-9
    z = np.abs(positive / max(n1, 1) - (with_word - positive) / max(n - n1, 1)) / spread
    z[with_word < 5] = 0
    return np.sort(known[np.argsort(-z, kind="stable")[:most]])


def _unlabelled(docs: DataFrame, labels: DataFrame, models: list[TargetModel]) -> DataFrame:
    """``features`` of every document that lacks a label, for which targets, and no labels from the classifiers yet.

    The features are the numbers of the metadata, then one bit for each name bucket and each word of the models.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, chunk in chunks(batch, "text", FOLDED):
                rows, words = _content(chunk)
                metadata = _metadata(chunk, rows, part.column(2), part.column(3))
                bits = np.column_stack([metadata[:, NUMBERS:], *(m.presence(rows, words, len(metadata)) for m in models)])
                packed = np.column_stack([metadata[:, :NUMBERS].copy().view(np.uint8), np.packbits(bits > 0, axis=1)])
                yield pa.record_batch([part.column(0), pa.array([row.tobytes() for row in packed], pa.binary())], names=["doc_id", "features"])

    features = docs.select(F.col("doc_id").cast("long"), "text", "source", "lang").mapInArrow(compute, "doc_id long, features binary")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*(F.max(F.col(t).isNotNull()).alias(t) for t in TARGETS))
    lacks = [~F.coalesce(t, F.lit(False)) for t in TARGETS]
    joined = features.join(known, "doc_id", "left").select("features", *(lack.alias(t) for lack, t in zip(lacks, TARGETS)))
    taught = (F.lit(None).cast("byte").alias(f"{t}_{pupil}") for t in TARGETS for pupil in PUPILS)
    return joined.where(" OR ".join(TARGETS)).select("*", *taught)


def _views(features: pa.Array, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each target, what its two classifiers see of stored ``features``."""
    packed = np.frombuffer(b"".join(features.to_pylist()), np.uint8).reshape(len(features), -1)
    numbers = packed[:, : 4 * NUMBERS].copy().view(np.float32)
    names, *words = np.split(np.unpackbits(packed[:, 4 * NUMBERS :], axis=1).astype(np.float32), np.cumsum([2 * NAMES, *sizes]), axis=1)[:-1]
    metadata = _with_intercept(np.column_stack([numbers, names]))
    return [(_with_intercept(own), metadata) for own in words]


def _sure(scores: np.ndarray, y: np.ndarray, confidence: float) -> tuple[float, float]:
    """Scores below the first value mean class 0, and above the second class 1, in a share of ``confidence`` of the known rows at least."""
    bounds = []
    for sign, label in ((1, 0), (-1, 1)):
        order = np.argsort(sign * scores, kind="stable")
        right = np.cumsum(y[order] == label) / np.arange(1, len(y) + 1)
        enough = np.flatnonzero(right >= confidence)
        bounds.append(scores[order[enough[-1]]] if len(enough) else -sign * np.inf)
    return bounds[0], bounds[1]


def _shares(y: np.ndarray, taught: tuple[int, int], influence: float) -> tuple[float, float]:
    """How much a taught row of each class counts, so that the classes keep their true proportion; nothing if one class is missing."""
    if not all(taught):
        return 0.0, 0.0
    shares = [influence * np.count_nonzero(y == label) / n for label, n in enumerate(taught)]
    return tuple(share / max(1.0, *shares) for share in shares)


def _teach(pool: DataFrame, sizes: list[int], weights: list[list[np.ndarray]], bounds: list[list[tuple[float, float]]]) -> DataFrame:
    """Give each classifier the labels of which the other one is sure; earlier labels stay where it is not."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            for target, views, pair, sure in zip(TARGETS, _views(batch["features"], sizes), weights, bounds):
                lacking = batch[target].to_numpy(zero_copy_only=False)
                for view, w, (low, high), pupil in zip(views, pair, sure, reversed(PUPILS)):
                    scores = view @ w.astype(view.dtype)
                    at = batch.schema.get_field_index(f"{target}_{pupil}")
                    labels = pa.array((scores > high).astype(np.int8))
                    labels = pc.if_else(pa.array(lacking & ((scores < low) != (scores > high))), labels, batch.column(at))
                    batch = batch.set_column(at, batch.schema.field(at), labels)
            yield batch

    return pool.mapInArrow(compute, pool.schema)


def _taught_slopes(pool: DataFrame, sizes: list[int], weights: list[list[np.ndarray]], shares: list[list[tuple[float, float]]]) -> list[list[np.ndarray]]:
    """``_slopes`` of both classifiers of each target over all documents that the other one labelled."""
    width = max(len(w) for pair in weights for w in pair)
    shape = len(TARGETS), 2, width, width + 1

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            if not batch.num_rows:
                continue
            for t, (target, views) in enumerate(zip(TARGETS, _views(batch["features"], sizes))):
                for i, (view, pupil) in enumerate(zip(views, PUPILS)):
                    y = batch[f"{target}_{pupil}"].fill_null(-1).to_numpy()
                    size = view.shape[1]
                    sums[t, i, :size, : size + 1] += _slopes(view[y >= 0], y[y >= 0], weights[t][i], shares[t][i])
        yield pa.record_batch([pa.array([sums.tobytes()], pa.binary())], names=["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_py()).reshape(shape)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    # Added up in a few tasks first, so that the driver gets as little from any number of documents.
    parts = pool.mapInArrow(compute, "sums binary").repartition(4).mapInArrow(add, "sums binary").collect()
    sums = sum((np.frombuffer(row.sums).reshape(shape) for row in parts), np.zeros(shape))
    return [[sums[t, i, : len(w), : len(w) + 1] for i, w in enumerate(pair)] for t, pair in enumerate(weights)]


def fit_quality(
    docs: DataFrame, labels: DataFrame, most_labelled: int = 6000, rounds: int = 3, confidence: float = 0.99, most_words: int = 150,
    influence: float = 0.1,
) -> dict[str, TargetModel]:
    """Learn to tell good from bad and toxic from harmless documents.

    Fits on about ``most_labelled`` labelled documents, chosen by a hash of their ids (all, if there are
    fewer), and on all documents without a label. One classifier sees the words, the other
    length, layout, source and language. Over ``rounds``, what one is sure of becomes a label
    for the other. A quarter of the labelled sample says from which score on a classifier is right
    in a share of ``confidence``, and serves to calibrate and combine both. Labels from a classifier
    keep the proportion of the classes, and together count ``influence`` times as much as the
    labelled sample at most, so that many uncertain labels never outvote few true ones.

    Only the labelled sample comes to the driver. The other documents are stored as some
    hundred bytes each, and every Newton step sums over all of them where they are.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = labels.select("doc_id", *TARGETS).where(place < most_labelled / max(labels.count(), 1)).dropDuplicates(["doc_id"])
    # The sample of labels is bounded by most_labelled.
    joined = docs.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id")
    sample = joined.select("text", "source", "lang", F.xxhash64("doc_id").alias("key"), *(F.coalesce(F.col(t).cast("int"), F.lit(-1)).alias(t) for t in TARGETS))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, chunk in chunks(batch, "text", FOLDED):
                rows, words = _content(chunk)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(part.num_rows + 1)), pa.int32()), pa.array(words))
                metadata = _metadata(chunk, rows, part.column(1), part.column(2))
                yield pa.record_batch([part.column(3), part.column(4), part.column(5), lists, pa.array(list(metadata), pa.list_(pa.float32()))], names=["key", *TARGETS, "words", "metadata"])

    found = sample.mapInArrow(features, "key long, quality int, toxic int, words array<long>, metadata array<float>").toArrow().combine_chunks().sort_by("key")
    column = {name: found[name].combine_chunks() for name in found.column_names}
    rows = np.repeat(np.arange(len(found)), column["words"].value_lengths().to_numpy())
    words = column["words"].flatten().to_numpy()
    metadata = column["metadata"].flatten().to_numpy().reshape(len(found), NUMBERS + 2 * NAMES)
    fold = column["key"].to_numpy() % 4 == 0

    models, views, known = [], [], [column[t].to_numpy() for t in TARGETS]
    for y in known:
        train = (y >= 0) & ~fold
        inside = train[rows]
        chosen_words = _telling_words((np.cumsum(train) - 1)[rows[inside]], words[inside], y[train].astype(float), most_words)
        models.append(TargetModel(chosen_words, *np.zeros((3, 1))))
        views.append([models[-1].presence(rows, words, len(y)), metadata])
    trained = [[(_with_intercept(view[(y >= 0) & ~fold].astype(np.float64)), y[(y >= 0) & ~fold]) for view in pair] for pair, y in zip(views, known)]
    weights = [[_logistic(x[:, :-1], y) for x, y in pair] for pair in trained]
    sizes = [len(m.words) for m in models]
    pool = _unlabelled(docs, labels, models)
    for _ in range(rounds):
        bounds = [
            [_sure(_with_intercept(view[(y >= 0) & fold]) @ w, y[(y >= 0) & fold], confidence) for view, w in zip(pair, own)]
            for pair, own, y in zip(views, weights, known)
        ]
        # Stored, so that the labels are worked out once and not in every step.
        pool = stored(_teach(pool, sizes, weights, bounds))
        taught = pool.agg(*(F.count_if(F.col(f"{t}_{pupil}") == label) for t in TARGETS for pupil in PUPILS for label in (0, 1))).first()
        shares = [
            [_shares(y, taught[at : at + 2], influence) for (_, y), at in zip(pair, (4 * t, 4 * t + 2))] for t, pair in enumerate(trained)
        ]
        for _ in range(STEPS):
            more = _taught_slopes(pool, sizes, weights, shares)
            before = weights
            weights = [[_newton_step(w, sums + _slopes(x, y, w)) for w, sums, (x, y) in zip(*each)] for each in zip(weights, more, trained)]
            if all(np.allclose(w, old, atol=1e-3) for pair, olds in zip(weights, before) for w, old in zip(pair, olds)):
                break
    for model, pair, own, y in zip(models, views, weights, known):
        held = (y >= 0) & fold
        model.content, model.metadata = own
        votes = np.column_stack([_logit(view[held], w) for view, w in zip(pair, own)])
        model.combined = _logistic(votes, y[held], ridge=1e-2)
    return dict(zip(TARGETS, models))


def score_quality(docs: DataFrame, models: dict[str, TargetModel]) -> DataFrame:
    """Score every whole document.

    ``docs`` needs ``doc_id, text, source`` and ``lang``; other columns are ignored. Returns one row per
    input row: ``doc_id``, the probabilities ``quality`` and ``toxicity``, their joint ``score`` (good and
    harmless), and ``kept``, true unless the document is likelier bad than good or likelier
    toxic than harmless. A null text has no words; null names count as empty ones.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, chunk in chunks(batch, "text", FOLDED):
                rows, words = _content(chunk)
                metadata = _metadata(chunk, rows, part.column(2), part.column(3))
                good, toxic = (models[t].score(rows, words, metadata) for t in TARGETS)
                columns = [part.column(0), *map(pa.array, (good, toxic, good * (1 - toxic), (good >= 0.5) & (toxic <= 0.5)))]
                yield pa.record_batch(columns, names=["doc_id", "quality", "toxicity", "score", "kept"])

    schema = "doc_id long, quality double, toxicity double, score double, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), "text", "source", "lang").mapInArrow(compute, schema)

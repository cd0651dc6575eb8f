"""Test items of benchmarks inside training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopspark.llm.expressions import lower_words
from hoopspark.llm.storage import broadcast_if_small, stored


def _shingles(texts: DataFrame, key: str, length: int) -> DataFrame:
    """``key, hash, shingle`` for every run of ``length`` words, repeats included."""
    each = texts.select(key, lower_words("text").alias("words")).select(key, "words", F.posexplode("words").alias("at", "word"))
    each = each.where(F.col("at") <= F.size("words") - length)
    following = [F.get("words", F.col("at") + i) for i in range(1, length)]
    return each.select(key, F.xxhash64("word", *following).alias("hash"), F.concat_ws(" ", "word", *following).alias("shingle"))


def benchmark_leaks(docs: DataFrame, items: DataFrame, shingle: int = 5, containment: float = 0.8) -> DataFrame:
    """Documents that contain ``containment`` or more of a test item's word shingles.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored. Case, punctuation and spacing don't matter. Returns one row per
    document and item: ``doc_id, item_id, n_shingles`` (distinct ones of the item),
    ``n_found`` and ``containment``. Null texts and texts shorter than a shingle contain
    nothing and aren't contained. Repeated rows of an id count as one text.

    Items are partitioned by size. An item's MinHash sketch is its smallest shingle hashes,
    as many as the largest item of its partition may miss and one more: a document that
    contains enough of the item has one of them, however long the document is. Documents
    that hold a sketch hash are candidates; their shingles are then compared word for word.
    """
    # A tenth of a shingle guards against rounding of shares such as 0.8 * 5.
    missing = F.floor((1 - containment) * (F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1) + 0.1)
    parts = stored(_shingles(items, "item_id", shingle).distinct())
    sizes = parts.groupBy("item_id").agg(F.count("*").alias("n_shingles"), F.array_sort(F.collect_set("hash")).alias("hashes"))
    sketches = sizes.select("item_id", F.explode(F.slice("hashes", F.lit(1), (missing + 1).cast("int"))).alias("hash"))
    sketches = broadcast_if_small(sketches)
    candidates = _shingles(docs, "doc_id", shingle).select("doc_id", "hash").join(sketches, "hash").select("doc_id", "item_id").distinct()
    candidates = stored(candidates)
    suspects = docs.join(broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    wanted = broadcast_if_small(parts.join(sizes.select("item_id", "n_shingles"), "item_id"))
    found = _shingles(suspects, "doc_id", shingle).join(wanted, ["hash", "shingle"])
    found = found.groupBy("doc_id", "item_id", "n_shingles").agg(F.countDistinct("hash").alias("n_found"))
    share = F.col("n_found") / F.col("n_shingles")
    return found.join(candidates, ["doc_id", "item_id"], "left_semi").withColumn("containment", share).where(share >= containment)


def drop_benchmark_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that contain no test item, with all their columns."""
    return docs.join(benchmark_leaks(docs, items, **options).select("doc_id").distinct(), "doc_id", "left_anti")

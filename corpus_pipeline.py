"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)`` and works on all that the
stage before it kept. ``run`` writes every stage's result as Parquet to the shared
checkpoint folder, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopspark.llm import benchmarks, lines, packing, passages, simhash
from hoopspark.llm.jobs import tokenizer_file
from hoopspark.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate, and boilerplate lines of the others."""
    return lines.apply_line_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return passages.drop_repeated_passages(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain test items of the benchmark table."""
    return benchmarks.drop_benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of the remaining documents in training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs

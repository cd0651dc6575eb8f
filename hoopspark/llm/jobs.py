"""Corpus jobs with production parameters: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopspark.llm import articles, benchmarks, chat, languages, licenses, lines, packing, passages, quality, simhash, token_files
from hoopspark.llm.storage import shared_folder


def tokenizer_file() -> str:
    """The word tokenizer in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    return lines.line_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier document, and a digest of the others."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    changed = passages.repeated_passages(docs)
    left = passages.word_digests(changed).select("doc_id", F.col("sha256").alias("left_sha256"))
    left = changed.select("doc_id", "n_removed").join(left, "doc_id")
    return passages.word_digests(docs).join(left, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("left_sha256", "sha256").alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return licenses.license_summary(spark.read.parquet(f"{data_dir}/documents.parquet"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain test items of the benchmark table."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmarks.benchmark_leaks(docs, items)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training sample for each of its participants."""
    return chat.speaker_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predicted = languages.predict_languages(docs, languages.fit_languages(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return articles.extract_articles(spark.read.parquet(f"{data_dir}/pages.parquet"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity of every document, learned from the label table."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return quality.score_quality(docs, quality.fit_quality(docs, labels))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files, and read from them where each document's ids stand."""
    path = f"{shared_folder(spark)}/token-ids-{uuid.uuid4().hex}"
    token_files.write_token_ids(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_file())
    return token_files.read_token_ids(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )

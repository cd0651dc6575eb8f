"""Licence notices in documents, found through a positional index of rare words."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopspark.llm.expressions import lower_words

#: Wording of common licence notices: label, template, key phrase that must stand at its place in the template.
NOTICES = [
    ("cc-by", "cc by", "cc by"),
    ("gpl", "general public license", "general public license"),
    ("reserved", "all rights reserved", "all rights reserved"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc0", "licensed under cc0 1 0 universal", "cc0"),
    ("creative-commons", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("mit", "spdx license identifier mit", "license identifier mit"),
    ("apache-2.0", "spdx license identifier apache 2 0", "license identifier apache 2 0"),
    ("gpl-3.0", "spdx license identifier gpl 3 0", "license identifier gpl 3 0"),
    ("bsd", "spdx license identifier bsd", "license identifier bsd"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
]
#: Labels whose template is a bare phrase.
PHRASES = ["cc-by", "gpl", "reserved"]


def inverse_document_frequency(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """How rare each word of a fixed vocabulary is among all documents."""
    found = docs.select(F.array_intersect(lower_words("text"), F.lit(vocabulary)).alias("words"))
    # A marker word counts the documents in the same pass.
    counts = found.select(F.explode(F.array_append("words", "")).alias("word")).groupBy("word").count().collect()
    counts = {row[0]: row[1] for row in counts}
    total = counts.get("", 0)
    return {word: math.log((1 + total) / (1 + counts.get(word, 0))) + 1 for word in vocabulary}


def _index(spark: SparkSession, idf: dict[str, float], notices: list[tuple[str, str, str]]) -> DataFrame:
    """One row per notice: the two rarest words of its key phrase with their places, the phrase, and the weight of each word."""
    rows = []
    for label, template, phrase in notices:
        words, key = template.split(), phrase.split()
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        rarest = sorted(range(at, at + len(key)), key=lambda i: (-idf[words[i]], i))[:2]
        second = rarest[-1]
        weights = [idf[w] for w in words]
        rows.append((label, words[rarest[0]], rarest[0], words[second], second, at, key, words, [w / sum(weights) for w in weights]))
    schema = "label string, rarest string, rarest_at int, second string, second_at int, key_at int, key array<string>, template array<string>, weights array<double>"
    return spark.createDataFrame(rows, schema)


def license_notices(docs: DataFrame, least_score: float = 0.0, notices: list[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """Find licence notices at any place of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Wherever the
    rarest word of a notice's key phrase stands, its second rarest must stand at the same
    distance as in the phrase; then the phrase is verified word for word. It makes the
    notice, however the sentence around it is put. The score is the share of the whole
    notice's word weights (inverse document frequencies over ``docs``) found in place;
    notices below ``least_score`` don't count.

    Returns one row per input row: ``doc_id``, ``n_words``, and ``notices``, an array of
    ``(label, start, score)`` with ``start`` the number of words before the key phrase.
    Texts that are null or have no words have no notices.
    """
    vocabulary = sorted({word for _, template, _ in notices for word in template.split()})
    index = _index(docs.sparkSession, inverse_document_frequency(docs, vocabulary), notices)
    rarest = [row[0] for row in index.select("rarest").distinct().collect()]
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), lower_words("text").alias("words"))
    each = words.select("doc_id", "row", "words", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("at", "word"))
    # The last word stays as well, so that no document is lost.
    hits = each.where(F.col("word").isin(rarest) | F.col("at").isNull() | (F.col("at") == F.col("n_words") - 1))
    placed = hits.join(F.broadcast(index), F.col("word") == F.col("rarest"), "left").withColumn("origin", F.col("at") - F.col("rarest_at"))

    def stands(words: str, at: str) -> F.Column:
        """Whether ``words`` stand ``at`` places after the notice's first word."""
        start = F.col("origin") + F.col(at)
        there = F.when(start >= 0, F.slice("words", start + 1, F.size(words)))
        return F.coalesce(there == F.col(words), F.lit(False))

    second = F.coalesce(F.get("words", F.col("origin") + F.col("second_at")) == F.col("second"), F.lit(False))
    in_place = F.transform("template", lambda w, i: F.when(F.get("words", F.col("origin") + i) == w, F.get("weights", i)).otherwise(0.0))
    score = F.when(second & stands("key", "key_at"), F.aggregate(in_place, F.lit(0.0), lambda a, b: a + b))
    scored = placed.select("doc_id", "row", "n_words", "label", (F.col("origin") + F.col("key_at")).cast("long").alias("start"), score.alias("score"))
    notice = F.when(F.col("score") >= least_score, F.struct("label", "start", F.least("score", F.lit(1.0)).alias("score")))
    return scored.groupBy("row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.array_sort(F.collect_set(notice)).alias("notices")
    ).drop("row")


def license_summary(docs: DataFrame) -> DataFrame:
    """Per document: the bare licence phrases with their first and last place, all labels, and the best score."""
    found = license_notices(docs)
    phrases = F.filter("notices", lambda n: n.label.isin(PHRASES))

    def labels(notices: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n.label))), ",")

    starts = F.transform(phrases, lambda n: n.start)
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n.score)), F.lit(0.0)).alias("score"),
    )

"""Column expressions on text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII letters and digits and everything beyond ASCII make up words; the rest separates them.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_words(text: str) -> Column:
    """The words of a text column in lower case; none for a null text.

    The Kelvin sign is the one character beyond ASCII whose lower case is an ASCII
    letter; it is set apart so that it spells no ASCII word.
    """
    lowered = F.lower(F.replace(F.col(text), F.lit("K"), F.lit("ĸ")))
    return F.coalesce(F.array_remove(F.split(lowered, SEPARATORS), ""), F.array().cast("array<string>"))


def document_id() -> Column:
    """``doc_id``, or for a row without one an id above ``2**62`` made from its text."""
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("long"), made)

"""Reduce feed extracts to their current rows.

The feed repeats rows exactly and sends corrected rows later with a newer
``EXTRACTED_AT``.  The current version of a key is the row with the greatest
``EXTRACTED_AT``; rows equal in key and timestamp are copies, so any of them
will do.  The reduction is ``row_number() = 1`` over the key ordered by the
timestamp.  Rows are dealt out first: otherwise Spark also sorts every input
file as a whole to drop older rows before the shuffle, which takes memory in
step with the largest file and hardly drops any.  They are dealt out by the
first key column alone, so that a later step by game needs no second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXTRACTED_AT = "EXTRACTED_AT"


def latest_rows(df: DataFrame, keys: Sequence[str], order_col: str = EXTRACTED_AT) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_col``.

    Column order and names are kept.  Rows whose ``order_col`` is NULL lose
    to any row with a value.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(order_col))
    return df.repartition(keys[0]).withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def lower_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case."""
    return df.toDF(*[c.lower() for c in df.columns])


def game_log_latest(game_logs: DataFrame) -> DataFrame:
    """Current version of every team-game, all feed columns in lower case.

    Idempotent, independent of input order, and a correction that lands
    later always wins.  Games in progress (NULL ``WL``) are kept.
    """
    return lower_columns(latest_rows(game_logs, ["GAME_ID", "TEAM_ID"]))


def season_extract_latest(df: DataFrame, entity: str) -> DataFrame:
    """Current row of a season extract per (``entity``, ``SEASON``)."""
    return latest_rows(df, [entity, "SEASON"])

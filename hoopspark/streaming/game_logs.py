"""Keep current game logs, team form and standings up to date from a stream.

Game-log files land in a folder; a file stream with the declared schema
reads them, and each micro-batch is merged with ``foreachBatch``:

1. The current-rows table is partitioned by ``season`` and a hash bucket of
   the team (``team_bucket``), so all of one team's games of a season sit in
   one partition.  For the partitions the batch touches, stored rows and the
   batch are merged (newest ``extracted_at`` per game and team wins) into a staged snapshot
   ``_staged/batch=<id>/attempt=<uuid>``, complete once its ``_SUCCESS``
   marker is written.
2. The snapshot replaces those partitions with dynamic partition overwrite;
   every other partition is left alone.
3. Team form and standings of the touched partitions are recomputed from
   the current rows and replace their own partitions in the same way.

Late rows and corrections are applied whenever they arrive; there is no
watermark, because none may be dropped.  The stream's checkpoint records
progress.  A batch replayed after a stop reuses a complete snapshot of an
earlier attempt (or writes a new attempt: merging is idempotent), so a
restart gives the same tables as one uninterrupted run.  Only a snapshot
written by the same run is removed after it has been applied.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopspark.functions import rnd, safe_div
from hoopspark.operators.cleaning import latest_rows, lower_columns
from hoopspark.operators.features import team_form
from hoopspark.sources.paths import children, exists, remove
from hoopspark.sources.schemas import GAME_LOGS

TEAM_BUCKETS = 16
PARTS = ["season", "team_bucket"]
FEED_COLUMNS = [f.name.lower() for f in GAME_LOGS.fields]


def _write_parts(df: DataFrame, path: str) -> None:
    (
        df.hint("rebalance", *PARTS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTS)
        .parquet(path)
    )


def _read_parts(spark: SparkSession, path: str, parts: DataFrame) -> DataFrame | None:
    """Stored rows of the touched partitions, or None when nothing is stored yet."""
    if not exists(path):
        return None
    stored = spark.read.parquet(path)
    return stored.join(F.broadcast(parts), PARTS, "left_semi")


def team_game_rows(current: DataFrame) -> DataFrame:
    """Typed team-game rows from current feed rows (lower-case columns)."""
    return current.select(
        "game_id", "season", F.to_date("game_date").alias("game_date"), "team_id",
        F.col("team_abbreviation").alias("team"), "matchup",
        F.col("matchup").contains(" vs. ").alias("is_home"), (F.col("wl") == "W").alias("is_win"),
        "pts", "plus_minus", "fg_pct", "fg3m", "reb", "ast", "tov", "team_bucket",
    )


def standings_rows(current: DataFrame) -> DataFrame:
    """Season record of every team from its current rows."""
    done = F.col("wl").isNotNull()
    agg = current.groupBy("team_id", "season", "team_bucket").agg(
        F.count_if(done).alias("gp"),
        F.count_if(F.col("wl") == "W").alias("w"),
        F.count_if(F.col("wl") == "L").alias("l"),
        F.max(F.when(done, F.to_date("game_date"))).alias("last_game_date"),
    )
    return agg.select(
        "team_id", "season", "gp", "w", "l", rnd(safe_div("w", "gp"), 3).alias("win_pct"), "last_game_date", "team_bucket"
    )


def form_rows(current: DataFrame) -> DataFrame:
    """Point-in-time form of the current rows, keeping the partition columns."""
    tg = team_game_rows(current)
    form = team_form(tg.drop("team_bucket"))
    buckets = tg.select("team_id", "season", "team_bucket").distinct()
    return form.join(buckets, ["team_id", "season"])


def _complete_attempt(batch_dir: str) -> str | None:
    """A fully written snapshot of this batch from an earlier attempt, if any."""
    for name in children(batch_dir):
        path = os.path.join(batch_dir, name)
        if exists(os.path.join(path, "_SUCCESS")):
            return path
    return None


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, derived: tuple[str, ...]) -> None:
    """Merge one micro-batch into the current rows and refresh derived tables."""
    rows = lower_columns(batch).withColumn("team_bucket", F.pmod(F.xxhash64("team_id"), F.lit(TEAM_BUCKETS)))
    if rows.limit(1).count() == 0:
        return
    parts = rows.select(*PARTS).distinct().collect()
    parts_df = spark.createDataFrame([tuple(p) for p in parts], "season string, team_bucket long")
    current_path = os.path.join(root, "current")
    batch_dir = os.path.join(root, "_staged", f"batch={batch_id}")
    staged = _complete_attempt(batch_dir)
    made_here = False
    if staged is None:
        staged = os.path.join(batch_dir, f"attempt={uuid.uuid4().hex[:12]}")
        stored = _read_parts(spark, current_path, parts_df)
        merged = rows if stored is None else stored.select(*rows.columns).unionByName(rows)
        merged = latest_rows(merged, ["game_id", "team_id"], "extracted_at")
        merged.write.partitionBy(*PARTS).parquet(staged)
        made_here = True
    snapshot = spark.read.parquet(staged)
    _write_parts(snapshot, current_path)
    current = spark.read.parquet(current_path).join(F.broadcast(parts_df), PARTS, "left_semi")
    if "form" in derived:
        _write_parts(form_rows(current), os.path.join(root, "form"))
    if "standings" in derived:
        _write_parts(standings_rows(current), os.path.join(root, "standings"))
    if made_here:
        remove(staged)


def run_game_log_stream(spark: SparkSession, landing_dir: str, root: str, derived: tuple[str, ...] = ("form", "standings"),
                        files_per_trigger: int = 1, available_now: bool = True, query_name: str | None = None):
    """Start (or resume) the game-log stream from ``landing_dir`` into ``root``.

    ``root`` holds the stream checkpoint and the ``current``, ``form`` and
    ``standings`` tables.  With ``available_now`` the query processes every
    landed file and stops; otherwise it keeps running.  Returns the
    streaming query handle.
    """
    stream = (
        spark.readStream.schema(GAME_LOGS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: merge_batch(spark, df, bid, root, derived)
    ).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    writer = writer.queryName(query_name or f"game_logs_{uuid.uuid4().hex[:8]}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The current game-log rows kept by the stream, 31 feed columns."""
    return spark.read.parquet(os.path.join(root, "current")).select(*FEED_COLUMNS)


def form_table(spark: SparkSession, root: str) -> DataFrame:
    """Team form kept by the stream."""
    return spark.read.parquet(os.path.join(root, "form")).select(
        "game_id", "season", "game_date", "team_id", "team", "is_home", "is_win", "game_num",
        "form_win_pct", "form_margin", "season_win_pct", "rest_days",
    )


def standings_table(spark: SparkSession, root: str) -> DataFrame:
    """Season records kept by the stream."""
    return spark.read.parquet(os.path.join(root, "standings")).select(
        "team_id", "season", "gp", "w", "l", "win_pct", "last_game_date"
    )

"""Jobs for loading the warehouse, publishing views, exports and audits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopspark.operators import cleaning, quality
from hoopspark.plans.core import game_features_imputed, team_season
from hoopspark.session import work_dir
from hoopspark.sources.export import write_json_lines
from hoopspark.sources.schemas import FACT_TABLES, SCHEMAS
from hoopspark.sources.tables import has_table, read_table, read_tables
from hoopspark.sources.views import build_views, query_views
from hoopspark.sources.warehouse import load_warehouse, publish_seasons
from hoopspark.sources.warehouse import table_counts as warehouse_table_counts

PREVIEW_ROWS = 40
PREVIEW_EXAMPLE = (
    "SELECT t.season, t.team, t.w, t.l, t.net_rating, count(p.player_id) AS players "
    "FROM v_team_season t LEFT JOIN v_player_season p ON p.team_id = t.team_id AND p.season = t.season "
    "GROUP BY t.season, t.team, t.w, t.l, t.net_rating ORDER BY t.net_rating DESC NULLS LAST, t.season, t.team"
)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed extract under ``data_dir`` into a fresh warehouse folder."""
    return load_warehouse(spark, data_dir, work_dir(spark, "warehouse")).select("table", "rows")


def season_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every season's feed and publish those that pass to the readers of a fresh warehouse folder."""
    return publish_seasons(spark, read_tables(spark, data_dir, FACT_TABLES), work_dir(spark, "published"))


def metrics_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three views and report each view's row count."""
    out = None
    for name in build_views(spark, data_dir):
        c = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


def sql_preview_of(spark: SparkSession, data_dir: str, query: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """First ``rows`` rows of an analyst query over the views, with its full row count.

    For trusted SQL only: Spark SQL can read paths and write files, so the
    text must come from the analyst, not from an untrusted source.  The query
    runs once: its result is written to the shared folder, and the preview and
    the count read it there.
    """
    build_views(spark, data_dir)
    path = work_dir(spark, "preview")
    result = query_views(spark, query).withColumn("place", F.monotonically_increasing_id())
    result.write.parquet(path)
    stored = spark.read.schema(result.schema).parquet(path)
    return stored.orderBy("place").limit(rows).withColumn("total_rows", F.lit(stored.count()).cast("long")).drop("place")


def sql_preview(spark: SparkSession, data_dir: str, query: str = PREVIEW_EXAMPLE, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Preview of an analyst question over the views (default: an example); for trusted SQL only."""
    return sql_preview_of(spark, data_dir, query, rows)


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the team-season view as JSON lines and read the records back."""
    path = os.path.join(work_dir(spark, "json-records"), "team_season")
    write_json_lines(team_season(spark, data_dir), path)
    lines = spark.read.text(path)
    return lines.select(
        F.get_json_object("value", "$.team_id").cast("long").alias("team_id"),
        F.get_json_object("value", "$.season").alias("season"),
        F.col("value").alias("json"),
    )


def game_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate current game rows game by game and report each row's status.

    Accepted rows go to a clean table and quarantined rows, with their
    reason, to a separate quarantine table, both partitioned by season; the
    report is read back from the two tables.
    """
    current = cleaning.game_log_latest(read_table(spark, data_dir, "game_logs"))
    status = quality.game_log_status(current, read_table(spark, data_dir, "teams")).persist()
    root = work_dir(spark, "game-log-quarantine")
    clean_path, bad_path = os.path.join(root, "clean"), os.path.join(root, "quarantine")
    accepted = status.filter(F.col("status") == "accepted").drop("status", "reason")
    quarantined = status.filter(F.col("status") == "quarantined").drop("status")
    accepted.write.partitionBy("season").parquet(clean_path)
    quarantined.write.partitionBy("season").parquet(bad_path)
    status.unpersist()
    clean = spark.read.schema(accepted.schema).parquet(clean_path).select(
        "game_id", "team_id", "season", F.lit("accepted").alias("status"), F.lit(None).cast("string").alias("reason")
    )
    bad = spark.read.schema(quarantined.schema).parquet(bad_path).select(
        "game_id", "team_id", "season", F.lit("quarantined").alias("status"), "reason"
    )
    return clean.unionByName(bad)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the seven feed tables."""
    return warehouse_table_counts(spark, data_dir, list(SCHEMAS))


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the warehouse invariants in the stored tables."""
    return quality.warehouse_audit({name: read_table(spark, data_dir, name) if has_table(data_dir, name) else None for name in SCHEMAS})


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity checks of the model dataset."""
    return quality.feature_audit(game_features_imputed(spark, data_dir))

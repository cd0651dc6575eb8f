"""The three clean views under their names in SQL, over the tables as they are stored now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopspark.operators import views
from hoopspark.sources.tables import read_table

#: Each view with the tables that it reads.
VIEWS = {
    "v_player_season": (views.player_season, ("player_season_base", "player_season_advanced")),
    "v_team_season": (views.team_season, ("teams", "team_season_base", "team_season_advanced")),
    "v_team_game": (views.team_game, ("game_logs",)),
}
#: Session setting that names the folder behind the published views.
PUBLISHED = "spark.hoopspark.publishedFolder"


def build_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Publish the views over the tables in ``data_dir``, replacing older ones."""
    for name, (view, tables) in VIEWS.items():
        view(*(read_table(spark, data_dir, table) for table in tables)).createOrReplaceTempView(name)
    spark.conf.set(PUBLISHED, data_dir)
    return list(VIEWS)


def refresh_views(spark: SparkSession, data_dir: str) -> None:
    """After a load into ``data_dir``: if the session's views show that folder, let them show the new tables."""
    if spark.conf.get(PUBLISHED, "").removeprefix("file:").lstrip("/") == data_dir.removeprefix("file:").lstrip("/"):
        build_views(spark, data_dir)


def query_views(spark: SparkSession, query: str) -> DataFrame:
    """Run SQL over the published views after looking up what is stored now, also by loads of other sessions."""
    published = spark.conf.get(PUBLISHED, "")
    if published:
        build_views(spark, published)
    return spark.sql(query)

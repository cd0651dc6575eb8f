"""Scouting dossiers: career rows, league context and closest peers per player."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopspark.operators.reports import league_averages
from hoopspark.operators.similarity import latest_targets, similar_players

SEASON_FIELDS = ["season", "team", "gp", "pts_pg", "reb_pg", "ast_pg", "ts_pct", "usg_pct", "net_rating"]
DOSSIER_NEIGHBOURS = 4


def scouting_dossier(player_season: DataFrame, k: int = DOSSIER_NEIGHBOURS) -> DataFrame:
    """One nested dossier per player.

    ``seasons`` holds every season row in season order; ``league`` the
    league averages of the player's latest season (NULL when that season has
    none); ``neighbours`` up to ``k`` peers of that season in rank order,
    empty when the player is not qualified then.  Arrays are built per
    player, so each holds at most one entry per season or per peer.
    """
    career = player_season.groupBy("player_id").agg(
        F.max_by("player_name", "season").alias("player_name"),
        F.max("season").alias("_latest"),
        F.sort_array(F.collect_list(F.struct(*SEASON_FIELDS))).alias("seasons"),
    )
    league = league_averages(player_season).select(
        F.col("season").alias("_latest"),
        F.struct("season", "avg_pts_pg", "avg_ts_pct", "avg_usg_pct").alias("league"),
    )
    peers = similar_players(player_season, k, targets=latest_targets(player_season))
    peers = peers.groupBy(F.col("target_id").alias("player_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "player_name", "team", "similarity"))).alias("_p")
    )
    j = career.join(league, "_latest", "left").join(peers, "player_id", "left")
    neighbours = F.transform(
        F.coalesce(F.col("_p"), F.array().cast(peers.schema["_p"].dataType)),
        lambda p: F.struct(p["player_name"].alias("player_name"), p["team"].alias("team"),
                           p["similarity"].alias("similarity")),
    )
    return j.select("player_id", "player_name", "seasons", "league", neighbours.alias("neighbours"))


def dossier_provenance(dossier: DataFrame) -> DataFrame:
    """The seasons and neighbour names each dossier rests on."""
    return dossier.select(
        "player_id",
        F.transform("seasons", lambda s: s["season"]).alias("seasons"),
        F.transform("neighbours", lambda n: n["player_name"]).alias("neighbours"),
    )

"""Outlooks that need last season's rows: opening games and next-season projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopspark.functions import next_season
from hoopspark.operators.features import MIN_GAME_NUM, paired_games
from hoopspark.operators.logistic import fit_logistics, probability
from hoopspark.operators.models import LOGISTIC_C
from hoopspark.operators.neighbours import top_k_neighbours
from hoopspark.operators.similarity import profile_zscores

OPENING_FEATURES = ["home_last_margin", "away_last_margin", "home_roster_carryover", "away_roster_carryover"]
COMPARABLES = 10


def opening_games(team_form: DataFrame, team_game: DataFrame, carryover: DataFrame, min_game_num: int = MIN_GAME_NUM) -> DataFrame:
    """Games in which a side has too few games for its form to count, with what is known before a season.

    ``home_last_margin`` and ``away_last_margin`` are the sides' mean margins in the season just before, and
    ``..._roster_carryover`` the shares of their rosters that stayed; all NULL where unknown. ``home_win`` is
    1, 0 or NULL. The earliest season has none before it and is left out.
    """
    games = paired_games(team_form, ["team_id", "season", "game_date", "game_num", "is_win"])
    games = games.where((F.col("h.game_num") < min_game_num) | (F.col("a.game_num") < min_game_num)).select(
        "game_id", F.col("h.season").alias("season"), F.col("h.game_date").alias("game_date"),
        F.col("h.team_id").alias("home_team_id"), F.col("a.team_id").alias("away_team_id"), F.col("h.is_win").cast("int").alias("home_win"),
    ).where(F.col("season") > team_game.agg(F.min("season")).scalar())
    margins = team_game.groupBy("team_id", next_season("season").alias("season")).agg(F.avg("plus_minus").alias("last_margin"))
    known = margins.join(carryover, ["team_id", "season"], "full")
    for side in ("home", "away"):
        own = known.select("season", *(F.col(c).alias(f"{side}_{c}") for c in ("team_id", "last_margin", "roster_carryover")))
        games = games.join(own, ["season", f"{side}_team_id"], "left")
    return games.select("game_id", "season", "game_date", "home_team_id", "away_team_id", *OPENING_FEATURES, "home_win")


def forecast_openings(games: DataFrame) -> DataFrame:
    """Add ``home_win_probability`` to stored ``opening_games``, for each season from those of all earlier seasons.

    All seasons' models are fitted together. A season is left out if the games before it hold no results
    or only one kind.
    """
    known = games.where("home_win IS NOT NULL")
    sizes = {r["season"]: (r["n"], r["wins"]) for r in known.groupBy("season").agg(F.count("*").alias("n"), F.sum("home_win").alias("wins")).collect()}
    trains = {}
    for season in sorted(r["season"] for r in games.select("season").distinct().collect()):
        before = [s for s in sizes if s < season]
        if 0 < sum(sizes[s][1] for s in before) < sum(sizes[s][0] for s in before):
            trains[season] = before, LOGISTIC_C
    p = F.lit(None).cast("double")
    for season, model in (fit_logistics(known, OPENING_FEATURES, "season", trains) if trains else {}).items():
        p = F.when(F.col("season") == season, probability(model, OPENING_FEATURES)).otherwise(p)
    columns = [c for c in games.columns if c != "home_win"]
    return games.where(F.col("season").isin(list(trains))).select(*columns, p.alias("home_win_probability"), "home_win")


def next_season_projections(player_season: DataFrame, k: int = COMPARABLES) -> DataFrame:
    """Project every current regular's next season from how similar players of the same age went on.

    Comparables are the ``k`` qualified rows of other players and earlier seasons with the closest z-profiles,
    among those whose player has a row in the season after. The mean change of their averages is added to the
    player's own; without comparables the projections are NULL.
    """
    rates = ["pts_pg", "reb_pg", "ast_pg"]
    rows = player_season.select("player_id", "season", "player_name", "age", *rates)
    pool = profile_zscores(player_season).join(rows, ["player_id", "season"]).where("age IS NOT NULL")
    current = player_season.agg(F.max("season")).scalar()
    # Ordered like player and season.
    pool = pool.withColumn("id", F.format_string("%020d-%s", "player_id", "season"))
    after = player_season.select("player_id", F.col("season").alias("next"), *(F.col(c).alias(f"next_{c}") for c in rates))
    went_on = pool.where(F.col("season") < current).withColumn("next", next_season("season")).join(after, ["player_id", "next"])
    targets = pool.where(F.col("season") == current)
    # The feed's ages can stand still, so a player's own earlier rows may be in the way; each of them gets a place more.
    own = targets.select("player_id", "age").join(went_on.select("player_id", "age"), ["player_id", "age"]).groupBy("player_id").count()
    more = own.agg(F.max("count")).first()[0] or 0
    near = top_k_neighbours(targets, went_on, ["age"], "id", "z", k + more, "cosine", exclude_self=False)
    changes = went_on.select(
        F.col("id").alias("neighbour_id"), F.struct("player_id", "season").alias("row"), *((F.col(f"next_{c}") - F.col(c)).alias(f"d_{c}") for c in rates)
    )
    near = near.join(changes, "neighbour_id").where(F.substring("target_id", 1, 20) != F.substring("neighbour_id", 1, 20))
    place = F.row_number().over(Window.partitionBy("target_id").orderBy("rank"))
    near = near.withColumn("place", place).where(F.col("place") <= k).groupBy(F.col("target_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("place", "row"))).alias("found"), *(F.avg(f"d_{c}").alias(f"d_{c}") for c in rates)
    )
    kept = F.coalesce(F.transform("found", lambda f: f["row"]), F.array().cast("array<struct<player_id: bigint, season: string>>"))
    return targets.join(near, "id", "left").select(
        "player_id", "player_name", "season", "age", kept.alias("comparables"),
        *((F.col(c) + F.col(f"d_{c}")).alias(f"projected_{c}") for c in rates),
    )

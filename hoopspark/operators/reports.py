"""Reports over the clean views: standings, histories, splits, leaderboards,
player search and directory, and analyst questions.

Every report answers for all seasons, teams or players at once.  Rankings
break ties by the entity id, ascending, so results are deterministic.
Per-group top-k uses ``row_number() <= k``, which Spark plans as a
``WindowGroupLimit`` that trims each group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopspark.functions import fold, next_season, rnd, safe_div
from hoopspark.functions.exprs import fold_text

LEADERBOARD_STATS = [
    "pts_pg", "reb_pg", "ast_pg", "stl_pg", "blk_pg", "ts_pct",
    "efg_pct", "usg_pct", "net_rating", "pie", "fg3a_pg",
]
COMPARISON_STATS = [
    "pts_pg", "reb_pg", "ast_pg", "stl_pg", "blk_pg", "min_pg",
    "ts_pct", "usg_pct", "net_rating", "pie",
]
IMPROVEMENT_METRICS = ["net_rating", "off_rating", "def_rating", "win_pct", "pace"]
PERCENTILE_STATS = ["pts_pg", "ts_pct", "usg_pct"]
PERCENTILES = [10, 25, 50, 75, 90]
REGULAR_MIN_GP = 40


def _in_season(df: DataFrame, season: str | None) -> DataFrame:
    """Rows of ``season``, or of the greatest season present when None.

    The greatest season is a scalar subquery, so the filter needs no join.
    """
    if season is not None:
        return df.filter(F.col("season") == F.lit(season))
    return df.filter(F.col("season") == df.agg(F.max("season")).scalar())


def seasons(team_season: DataFrame) -> DataFrame:
    """Distinct seasons of the team-season view, ascending."""
    return team_season.select("season").distinct().orderBy("season")


def standings(team_season: DataFrame) -> DataFrame:
    """Every season's teams ranked by winning percentage (NULL last), ties by id."""
    w = Window.partitionBy("season").orderBy(F.desc_nulls_last("win_pct"), "team_id")
    return team_season.select(
        "season",
        F.row_number().over(w).cast("long").alias("position"),
        "team_id", "team", "team_name", "gp", "w", "l", "win_pct",
        "off_rating", "def_rating", "net_rating",
    )


def best_team_per_season(team_season: DataFrame) -> DataFrame:
    """The team with the highest net rating per season, ties by lower id.

    An aggregation (``max_by``) rather than a window, so it combines
    map-side.
    """
    best = team_season.filter(F.col("net_rating").isNotNull()).groupBy("season").agg(
        F.max_by(
            F.struct("team_id", F.col("team").alias("best_team"), "w", "l", "net_rating"),
            F.struct("net_rating", (-F.col("team_id")).alias("_neg_id")),
        ).alias("r")
    )
    return best.select("season", "r.team_id", "r.best_team", "r.w", "r.l", "r.net_rating")


def team_history(team_season: DataFrame) -> DataFrame:
    """Every team's seasons, oldest first, numbered."""
    w = Window.partitionBy("team_id").orderBy("season")
    return team_season.select(
        "team_id", "season", F.row_number().over(w).cast("long").alias("season_number"),
        "gp", "w", "l", "win_pct", "off_rating", "def_rating", "net_rating", "pace",
    )


def player_history(player_season: DataFrame) -> DataFrame:
    """Every player's career rows, oldest first, under the latest row's name."""
    by_player = Window.partitionBy("player_id")
    ordered = by_player.orderBy("season")
    return player_season.select(
        "player_id",
        F.max_by("player_name", "season").over(by_player).alias("display_name"),
        "season",
        F.row_number().over(ordered).cast("long").alias("season_number"),
        "team", "gp", "pts_pg", "reb_pg", "ast_pg", "ts_pct", "usg_pct",
    )


def player_index(player_season: DataFrame, season: str | None = None) -> DataFrame:
    """Id, name and team of every player in a season (default: the latest)."""
    return _in_season(player_season, season).select("player_id", "player_name", "team_id", "team")


def home_away_splits(team_game: DataFrame) -> DataFrame:
    """Home and road record per team and season."""
    venue = F.when(F.col("is_home"), F.lit("home")).otherwise(F.lit("away"))
    return team_game.groupBy("team_id", "season", venue.alias("venue")).agg(
        F.count(F.lit(1)).alias("gp"),
        F.count_if(F.col("is_win")).alias("w"),
        rnd(F.avg("pts"), 1).alias("pts_pg"),
        rnd(F.avg("plus_minus"), 1).alias("avg_margin"),
    )


def leaderboard(player_season: DataFrame, stat: str, season: str | None = None, limit: int = 10,
                min_gp: int = REGULAR_MIN_GP) -> DataFrame:
    """One season's top ``limit`` players in ``stat`` among those with ``min_gp`` games."""
    if stat not in LEADERBOARD_STATS:
        raise ValueError(f"stat must be one of {', '.join(LEADERBOARD_STATS)}; got {stat!r}")
    if not 1 <= int(limit) <= 100:
        raise ValueError("limit must be between 1 and 100")
    rows = _in_season(player_season, season).filter(F.col("gp") >= min_gp)
    order = [F.desc_nulls_last(stat), F.asc("player_id")]
    top = rows.orderBy(*order).limit(int(limit))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "player_id", "player_name", "team", "season", "gp", "min_pg", F.col(stat).alias("value"),
    )


def leaderboards_all(player_season: DataFrame, k: int = 10, min_gp: int = REGULAR_MIN_GP,
                     stats: list[str] | None = None) -> DataFrame:
    """The top ``k`` of every season in each allowed statistic."""
    stats = stats or LEADERBOARD_STATS
    long = player_season.filter(F.col("gp") >= min_gp).unpivot(
        ["season", "player_id", "player_name", "team", "gp"], stats, "stat", "value"
    ).filter(F.col("value").isNotNull())
    w = Window.partitionBy("season", "stat").orderBy(F.desc("value"), "player_id")
    ranked = long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "season", "stat", F.col("rank").cast("long"), "player_id", "player_name", "team", "gp",
        F.col("value").cast("double"),
    )


def name_index(player_season: DataFrame) -> DataFrame:
    """Every player's names by the letter triples of their folded form, for ``player_search``.

    One row per triple and name: ``triple``, ``folded``, ``player_id``, ``player_name`` and ``season``, the latest
    one under this name. A name of one or two letters is a triple by itself. Only distinct names are folded.
    Rows are sorted by triple, so that a stored index is read at the asked triple alone.
    """
    names = player_season.groupBy("player_id", "player_name").agg(F.max("season").alias("season"))
    folded = names.select("player_name").distinct().withColumn("folded", fold("player_name"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("folded") - 2, F.lit(1)))
    triples = F.array_distinct(F.transform(starts, lambda at: F.substring("folded", at, F.lit(3))))
    found = names.join(folded, "player_name").select(F.explode(triples).alias("triple"), "folded", "player_id", "player_name", "season")
    return found.repartitionByRange("triple").sortWithinPartitions("triple")


def player_search(names: DataFrame, q: str, limit: int = 10) -> DataFrame:
    """Players whose name contains ``q``, ignoring case and accents, newest first.

    ``names`` is a ``name_index``. Its rows at one triple of ``q`` are compared with the whole of it; ``%``
    and ``_`` in ``q`` stand for any letters and one letter.
    """
    if q is None or len(q) < 2:
        raise ValueError("q must have at least 2 characters")
    if not 1 <= int(limit) <= 50:
        raise ValueError("limit must be between 1 and 50")
    fragment = fold_text(q)
    literal = max(fragment.replace("%", "_").split("_"), key=len)
    near = F.col("triple") == literal[:3] if len(literal) >= 3 else F.col("triple").contains(literal)
    pattern = "%" + fragment.replace("\\", "\\\\") + "%"
    hits = names.where(near & F.col("folded").like(pattern)).select("player_id", "player_name", "season").distinct()
    hits = hits.select("player_id", "player_name", F.max("season").over(Window.partitionBy("player_id")).alias("latest_season"))
    order = [F.desc("latest_season"), F.asc("player_name"), F.asc("player_id")]
    top = hits.orderBy(*order).limit(int(limit))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "player_id", "player_name", "latest_season",
    )


def player_directory(player_season: DataFrame, season: str | None = None) -> DataFrame:
    """A season's players (default: latest) grouped by the folded first letter."""
    idx = player_index(player_season, season)
    folded = fold(F.col("player_name"))
    idx = idx.withColumn("_f", folded).withColumn(
        "letter", F.upper(F.substring(F.regexp_replace(F.col("_f"), r"^\s+", ""), 1, 1))
    )
    w = Window.partitionBy("letter").orderBy("_f", "player_name", "player_id")
    return idx.select(
        "letter", F.row_number().over(w).cast("long").alias("position"), "player_id", "player_name", "team"
    )


def player_latest(player_season: DataFrame) -> DataFrame:
    """Each player's latest-season scoring, rebounding, playmaking, efficiency and usage."""
    snap = player_season.groupBy("player_id").agg(
        F.max_by(F.struct("season", "team", "pts_pg", "reb_pg", "ast_pg", "ts_pct", "usg_pct"), "season").alias("r")
    )
    return snap.select("player_id", "r.*")


def team_improvement(team_season: DataFrame, metric: str = "net_rating") -> DataFrame:
    """Teams ranked within each season by the change in ``metric`` from the season before.

    Lower is better for ``def_rating``, so its improvement is previous minus
    current.
    """
    if metric not in IMPROVEMENT_METRICS:
        raise ValueError(f"metric must be one of {', '.join(IMPROVEMENT_METRICS)}; got {metric!r}")
    prev = team_season.select(
        "team_id", next_season("season").alias("season"), F.col(metric).alias("previous")
    ).filter(F.col("previous").isNotNull())
    cur = team_season.select("team_id", "season", "team", F.col(metric).alias("current")).filter(
        F.col("current").isNotNull()
    )
    j = cur.join(prev, ["team_id", "season"])
    diff = F.col("previous") - F.col("current") if metric == "def_rating" else F.col("current") - F.col("previous")
    j = j.withColumn("improvement", diff)
    w = Window.partitionBy("season").orderBy(F.desc("improvement"), "team_id")
    return j.select(
        "season", "team_id", "team", F.lit(metric).alias("metric"), "previous", "current", "improvement",
        F.row_number().over(w).cast("long").alias("rank"),
    )


def player_comparison_pairs(player_season: DataFrame, pairs: DataFrame) -> DataFrame:
    """Side-by-side statistics for every (player_a, player_b, season) pair.

    A pair where either player has no row that season gives no rows.
    """
    long = player_season.unpivot(["player_id", "season"], COMPARISON_STATS, "stat", "value")
    a = long.select(F.col("player_id").alias("player_a"), "season", "stat", F.col("value").cast("double").alias("a_value"))
    b = long.select(F.col("player_id").alias("player_b"), "season", "stat", F.col("value").cast("double").alias("b_value"))
    j = pairs.select("player_a", "player_b", "season").join(a, ["player_a", "season"]).join(
        b, ["player_b", "season", "stat"]
    )
    return j.select(
        "player_a", "player_b", "season", "stat", "a_value", "b_value",
        (F.col("a_value") - F.col("b_value")).alias("diff"),
    )


def player_comparison(player_season: DataFrame, player_a: int, player_b: int, season: str) -> DataFrame:
    """Two players' statistics for one season side by side, with differences."""
    spark = player_season.sparkSession
    pairs = spark.createDataFrame([(int(player_a), int(player_b), str(season))], "player_a long, player_b long, season string")
    return player_comparison_pairs(player_season, pairs).select("stat", "a_value", "b_value", "diff")


def efficient_scorers(player_season: DataFrame, min_gp: int = REGULAR_MIN_GP, min_usg: float = 0.30,
                      k: int = 10) -> DataFrame:
    """Per season, the best true shooting among high-usage regulars."""
    rows = player_season.filter(
        (F.col("gp") >= min_gp) & (F.col("usg_pct") >= F.lit(min_usg)) & F.col("ts_pct").isNotNull()
    )
    w = Window.partitionBy("season").orderBy(F.desc("ts_pct"), "player_id")
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "season", F.col("rank").cast("long"), "player_id", "player_name", "team", "gp", "usg_pct", "ts_pct", "pts_pg"
    )


def road_records(team_game: DataFrame) -> DataFrame:
    """Teams ranked per season by road wins, then road win rate, then id.

    ``team`` is the abbreviation on the team's latest game of the season.
    One aggregation by team and season gives both the road counts and that
    abbreviation.
    """
    per = team_game.groupBy("team_id", "season").agg(
        F.count_if(~F.col("is_home")).alias("gp"),
        F.count_if(~F.col("is_home") & F.col("is_win")).alias("w"),
        F.max_by("team", F.struct("game_date", "game_id")).alias("team"),
    ).filter(F.col("gp") > 0)
    per = per.withColumn("win_pct", rnd(safe_div("w", "gp"), 3))
    w = Window.partitionBy("season").orderBy(F.desc("w"), F.desc("win_pct"), "team_id")
    return per.select(
        "season", F.row_number().over(w).cast("long").alias("rank"), "team_id", "team", "gp", "w", "win_pct"
    )


def league_averages(player_season: DataFrame, min_gp: int = REGULAR_MIN_GP) -> DataFrame:
    """Per-season unweighted means over regulars: points, true shooting, usage.

    Points per game are already rounded to tenths, so their mean is taken as
    an exact integer sum of tenths, which any engine and any partitioning
    reproduce bit for bit.
    """
    rows = player_season.filter(F.col("gp") >= min_gp)
    tenths = F.round(F.col("pts_pg") * 10).cast("long")
    return rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("players"),
        rnd(F.sum(tenths) / (F.lit(10.0) * F.count("pts_pg")), 1).alias("avg_pts_pg"),
        rnd(F.avg("ts_pct"), 3).alias("avg_ts_pct"),
        rnd(F.avg("usg_pct"), 3).alias("avg_usg_pct"),
    )


def player_stat_percentiles(player_season: DataFrame, min_gp: int = REGULAR_MIN_GP, accuracy: int = 10000,
                            stats: list[str] | None = None, percentiles: list[int] | None = None) -> DataFrame:
    """Approximate league percentiles per season and statistic among regulars.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work
    combines map-side; each reported value is one of the group's values.
    """
    stats = stats or PERCENTILE_STATS
    pcts = percentiles or PERCENTILES
    long = player_season.filter(F.col("gp") >= min_gp).unpivot(
        ["season", "player_id"], stats, "stat", "value"
    ).filter(F.col("value").isNotNull())
    agg = long.groupBy("season", "stat").agg(
        F.percentile_approx("value", [p / 100.0 for p in pcts], accuracy).alias("vals"),
        F.count(F.lit(1)).alias("n"),
    )
    pct_arr = F.array(*[F.lit(int(p)).cast("long") for p in pcts])
    z = agg.select("season", "stat", "n", F.arrays_zip(pct_arr.alias("percentile"), F.col("vals").alias("value")).alias("z"))
    return z.select("season", "stat", F.explode("z").alias("e"), "n").select(
        "season", "stat", F.col("e.percentile").alias("percentile"), F.col("e.value").cast("double").alias("value"), "n"
    )


def record_reconciliation(team_season_base: DataFrame, game_log_current: DataFrame) -> DataFrame:
    """Reported games, wins and losses per team-season against current game-log counts."""
    reported = team_season_base.select(
        F.col("TEAM_ID").alias("team_id"), F.col("SEASON").alias("season"),
        F.col("GP").alias("gp"), F.col("W").alias("w"), F.col("L").alias("l"),
    ).distinct()
    logs = game_log_current.groupBy("team_id", "season").agg(
        F.count("wl").alias("log_gp"),
        F.count_if(F.col("wl") == "W").alias("log_w"),
        F.count_if(F.col("wl") == "L").alias("log_l"),
    )
    j = reported.join(logs, ["team_id", "season"], "left")
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("log_gp", "log_w", "log_l")]
    j = j.select("team_id", "season", "gp", "w", "l", *cols)
    return j.withColumn(
        "matches",
        (F.col("gp") == F.col("log_gp")) & (F.col("w") == F.col("log_w")) & (F.col("l") == F.col("log_l")),
    )


def head_to_head(game_results: DataFrame) -> DataFrame:
    """Season record between every two teams that met, from completed games.

    Each pair is keyed by the lower team id (``team_a``) and the higher
    (``team_b``); only pairs that actually played appear, so the output
    grows with the games, not with the square of the teams.
    """
    a_home = F.col("home_team_id") < F.col("away_team_id")
    margin = F.col("home_pts") - F.col("away_pts")
    g = game_results.select(
        "season",
        F.least("home_team_id", "away_team_id").alias("team_a"),
        F.greatest("home_team_id", "away_team_id").alias("team_b"),
        F.when(a_home, margin).otherwise(-margin).alias("a_margin"),
    )
    return g.groupBy("season", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("a_margin") > 0).alias("a_wins"),
        F.count_if(F.col("a_margin") < 0).alias("b_wins"),
        rnd(F.avg("a_margin"), 1).alias("a_avg_margin"),
    )


def rest_impact(game_features: DataFrame) -> DataFrame:
    """Home win rate by the rest-day difference (home minus away) of labelled games."""
    labelled = game_features.filter(F.col("home_win").isNotNull())
    diff = (F.col("home_rest_days") - F.col("away_rest_days")).alias("rest_diff")
    return labelled.groupBy(diff).agg(
        F.count(F.lit(1)).alias("games"), F.avg("home_win").alias("home_win_rate")
    )


def career_arcs(player_season: DataFrame) -> DataFrame:
    """Each player's peak scoring season and the rise from the season before it.

    The earliest season wins a tie.  The season before is the player's previous one with a row,
    however many years lie between; it is NULL if the career began with the peak.
    """
    before = Window.partitionBy("player_id").orderBy("season")
    rows = player_season.select(
        "player_id", "player_name", "season", "pts_pg",
        F.lag("season").over(before).alias("previous_season"), F.lag("pts_pg").over(before).alias("previous_pts_pg"),
        (-F.row_number().over(before)).alias("earliness"),
    )
    peak = F.max_by(F.struct("season", "pts_pg", "previous_season", "previous_pts_pg"), F.struct("pts_pg", "earliness"))
    return rows.groupBy("player_id").agg(F.max_by("player_name", "season").alias("player_name"), peak.alias("peak")).select(
        "player_id", "player_name", F.col("peak.season").alias("peak_season"), F.col("peak.pts_pg").alias("peak_pts_pg"),
        "peak.previous_season", (F.col("peak.pts_pg") - F.col("peak.previous_pts_pg")).alias("change"),
    )


def team_efficiency(latest_logs: DataFrame) -> DataFrame:
    """Efficiency ratings, pace and shooting of every club and season, from box scores.

    A game counts if both sides have a row with all box-score figures needed.  Possessions are
    shots not rebounded by the shooter, plus turnovers and the free throws that end one.
    """
    needed = ["pts", "fgm", "fga", "fg3m", "fta", "oreb", "tov"]
    possessions = F.col("fga") - F.col("oreb") + F.col("tov") + 0.44 * F.col("fta")
    side = F.struct("team_id", "season", "pts", "fgm", "fga", "fg3m", "fta", possessions.alias("poss"))
    complete = F.lit(True)
    for figure in needed:
        complete = complete & F.col(figure).isNotNull()
    games = latest_logs.groupBy("game_id").agg(
        F.count("*").alias("sides"), F.count_if(complete).alias("complete"),
        F.min_by(side, "team_id").alias("a"), F.max_by(side, "team_id").alias("b"),
    ).where("sides = 2 AND complete = 2")
    both = F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")), F.struct(F.col("b").alias("own"), F.col("a").alias("other")))
    rows = games.select(F.explode(both).alias("game")).select("game.own.*", F.col("game.other.pts").alias("other_pts"), F.col("game.other.poss").alias("other_poss"))
    total = {c: F.sum(c) for c in ("pts", "fgm", "fga", "fg3m", "fta", "poss", "other_pts", "other_poss")}
    rated = rows.groupBy("team_id", "season").agg(
        F.count("*").alias("games"),
        safe_div(100 * total["pts"], total["poss"]).alias("off_rating"),
        safe_div(100 * total["other_pts"], total["other_poss"]).alias("def_rating"),
        (total["poss"] / F.count("*")).alias("pace"),
        safe_div(total["fgm"] + 0.5 * total["fg3m"], total["fga"]).alias("efg_pct"),
        safe_div(total["pts"], 2 * (total["fga"] + 0.44 * total["fta"])).alias("ts_pct"),
    )
    net = (F.col("off_rating") - F.col("def_rating")).alias("net_rating")
    return rated.select("team_id", "season", "games", "off_rating", "def_rating", net, "pace", "efg_pct", "ts_pct")

"""Point-in-time team form, roster carryover and the per-game model dataset.

Form is a running computation over each team-season's games in
``(game_date, game_id)`` order.  A plain window partitioned by team and
season would put a whole team-season into one task, and one club (a touring
side that plays every league) can hold a large share of all rows.  So the
running sums are built in two levels whose partitions stay small:

1. games are grouped into team-days, and a window over the days of a
   team-season (at most one row per calendar day) gives each day's offsets;
2. a window over one team-day numbers its games by ``game_id``.

Position and cumulative sums follow by addition.  The ten-game frame is the
difference of cumulative sums at positions ``p - 1`` and ``p - 11``.  A window
over stretches of a team-season's positions brings both together; the last games
of a stretch also go to the next one.  Sums are of integers, so the result is
exact and equals a windowed average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopspark.functions import next_season, rnd, safe_div, win_int
from hoopspark.operators.cleaning import season_extract_latest

FORM_WINDOW = 10
OPENER_REST_DAYS = 3
REST_CAP = 7
MIN_GAME_NUM = 6
#: Games of a team-season that one window looks at together.
STRETCH = 4096

FEATURES = [
    "home_form_win_pct", "away_form_win_pct",
    "home_form_margin", "away_form_margin",
    "home_season_win_pct", "away_season_win_pct",
    "home_rest_days", "away_rest_days",
]
CARRYOVER_FEATURES = ["home_roster_carryover", "away_roster_carryover"]


def game_sequence(team_game: DataFrame) -> DataFrame:
    """Number every team's games within each season and carry running sums.

    Output: the team_game columns plus ``pos`` (1-based game number),
    inclusive running sums ``cw`` (wins), ``ps`` (plus-minus, NULL as 0) and
    ``pc`` (non-NULL plus-minus count), ``prev_date`` (date of the previous
    game of the season, NULL for the opener) and ``games`` (the team's number
    of games in the season).
    """
    g = team_game.withColumn("_w", win_int("is_win")).withColumn(
        "_ps", F.coalesce(F.col("plus_minus"), F.lit(0))
    ).withColumn("_pc", F.col("plus_minus").isNotNull().cast("long"))

    day_keys = ["team_id", "season", "game_date"]
    days = g.groupBy(*day_keys).agg(
        F.count(F.lit(1)).alias("_dn"),
        F.sum("_w").alias("_dw"),
        F.sum("_ps").alias("_dps"),
        F.sum("_pc").alias("_dpc"),
    )
    before = Window.partitionBy("team_id", "season").orderBy("game_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    by_day = Window.partitionBy("team_id", "season").orderBy("game_date")
    days = days.select(
        *day_keys,
        F.coalesce(F.sum("_dn").over(before), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_dw").over(before), F.lit(0)).alias("_w0"),
        F.coalesce(F.sum("_dps").over(before), F.lit(0)).alias("_ps0"),
        F.coalesce(F.sum("_dpc").over(before), F.lit(0)).alias("_pc0"),
        F.lag("game_date").over(by_day).alias("_prev_day"),
        F.sum("_dn").over(Window.partitionBy("team_id", "season")).alias("games"),
    )

    in_day = Window.partitionBy(*day_keys).orderBy("game_id")
    upto = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = g.select(
        *team_game.columns,
        F.row_number().over(in_day).alias("_rn"),
        F.sum("_w").over(upto).alias("_lw"),
        F.sum("_ps").over(upto).alias("_lps"),
        F.sum("_pc").over(upto).alias("_lpc"),
    )
    j = local.join(days, day_keys)
    return j.select(
        *team_game.columns,
        (F.col("_n0") + F.col("_rn")).cast("long").alias("pos"),
        (F.col("_w0") + F.col("_lw")).cast("long").alias("cw"),
        (F.col("_ps0") + F.col("_lps")).cast("long").alias("ps"),
        (F.col("_pc0") + F.col("_lpc")).cast("long").alias("pc"),
        F.when(F.col("_rn") == 1, F.col("_prev_day")).otherwise(F.col("game_date")).alias("prev_date"),
        "games",
    )


def team_form(team_game: DataFrame, window: int = FORM_WINDOW, opener_rest: int = OPENER_REST_DAYS,
              stretch_games: int = STRETCH) -> DataFrame:
    """Form of every team going into every game, from earlier games only.

    ``game_num`` is the 1-based position in the team-season; over up to
    ``window`` earlier games ``form_win_pct`` is the share of wins (unknown
    results count as losses) and ``form_margin`` the mean plus-minus
    ignoring NULLs; ``season_win_pct`` covers all earlier games of the
    season; ``rest_days`` counts days since the previous game (0 on the same
    day), ``opener_rest`` for the first game.  The three rates are NULL for
    the opener.
    """
    seq = game_sequence(team_game)

    def stretch(pos: F.Column) -> F.Column:
        return F.floor((pos - 1) / F.lit(stretch_games))

    own, last = stretch(F.col("pos")), stretch(F.least(F.col("pos") + F.lit(window + 1), F.col("games")))
    placed = seq.select(
        "game_id", "season", "game_date", "team_id", "team", "is_home", "is_win", "plus_minus", "prev_date", "pos", "cw", "ps", "pc",
        F.explode(F.sequence(own, last)).alias("stretch"),
    )
    in_stretch = Window.partitionBy("team_id", "season", "stretch").orderBy("pos")
    j = placed.select("*", *(F.lag(c, window + 1).over(in_stretch).alias(f"b_{c}") for c in ("cw", "ps", "pc"))).where(own == F.col("stretch"))
    prev_cw = F.col("cw") - win_int("is_win")
    prev_ps = F.col("ps") - F.coalesce(F.col("plus_minus"), F.lit(0))
    prev_pc = F.col("pc") - F.col("plus_minus").isNotNull().cast("long")
    b_cw = F.coalesce(F.col("b_cw"), F.lit(0))
    b_ps = F.coalesce(F.col("b_ps"), F.lit(0))
    b_pc = F.coalesce(F.col("b_pc"), F.lit(0))
    n_prev = F.col("pos") - F.lit(1)
    n_frame = F.least(n_prev, F.lit(window))
    return j.select(
        "game_id",
        "season",
        "game_date",
        "team_id",
        "team",
        "is_home",
        "is_win",
        F.col("pos").alias("game_num"),
        safe_div(prev_cw - b_cw, n_frame).alias("form_win_pct"),
        safe_div(prev_ps - b_ps, prev_pc - b_pc).alias("form_margin"),
        safe_div(prev_cw, n_prev).alias("season_win_pct"),
        F.coalesce(F.datediff("game_date", "prev_date"), F.lit(opener_rest)).cast("long").alias("rest_days"),
    )


def current_form(team_game: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Each team's form in its latest season, including its latest game.

    Over the ``window`` newest games of that season: ``form_win_pct``
    (3 decimals) and ``form_margin`` (2 decimals, NULLs ignored); over the
    whole season ``season_win_pct`` (3 decimals) and ``games``.  ``team`` is
    the abbreviation on the newest game.
    """
    # Two games tell a season's form: the newest, and the one just before the frame.
    ends = game_sequence(team_game).where(F.col("pos").isin(F.col("games"), F.col("games") - F.lit(window)))
    sums = F.struct("pos", "cw", "ps", "pc", "team")
    seasons = ends.groupBy("team_id", "season").agg(F.max(sums).alias("last"), F.min(sums).alias("before"))
    latest = seasons.groupBy("team_id").agg(F.max(F.struct("season", "last", "before")).alias("r"))
    has_before = F.col("r.before.pos") < F.col("r.last.pos")
    j = latest.select(
        "team_id", "r.season", "r.last.*", *(F.when(has_before, F.col(f"r.before.{c}")).alias(f"b_{c}") for c in ("cw", "ps", "pc"))
    )
    b_cw = F.coalesce(F.col("b_cw"), F.lit(0))
    b_ps = F.coalesce(F.col("b_ps"), F.lit(0))
    b_pc = F.coalesce(F.col("b_pc"), F.lit(0))
    return j.select(
        "team_id",
        "team",
        "season",
        F.col("pos").alias("games"),
        rnd(safe_div(F.col("cw") - b_cw, F.least(F.col("pos"), F.lit(window))), 3).alias("form_win_pct"),
        rnd(safe_div(F.col("ps") - b_ps, F.col("pc") - b_pc), 2).alias("form_margin"),
        rnd(safe_div(F.col("cw"), F.col("pos")), 3).alias("season_win_pct"),
    )


def roster_carryover(player_season_base: DataFrame) -> DataFrame:
    """Share of a team's season-Y minutes played by players still on it in Y+1.

    One row per (team, Y) in the input, labelled with season Y+1.  Raw
    minute totals are used, with no games filter; NULL minutes count as 0;
    the ratio is NULL when the team's minutes sum to 0.  The season after
    the last loaded one gets 0.0 rows and the first loaded season none.
    """
    cur = season_extract_latest(player_season_base, "PLAYER_ID").select(
        F.col("PLAYER_ID").alias("player_id"),
        F.col("TEAM_ID").alias("team_id"),
        F.col("SEASON").alias("season"),
        F.coalesce(F.col("MIN"), F.lit(0.0)).alias("minutes"),
    )
    nxt = cur.select("player_id", "team_id", F.col("season").alias("next"), F.lit(True).alias("kept"))
    j = cur.withColumn("next", next_season("season")).join(nxt, ["player_id", "team_id", "next"], "left")
    return j.groupBy("team_id", F.col("next").alias("season")).agg(
        safe_div(
            F.sum(F.when(F.col("kept"), F.col("minutes")).otherwise(F.lit(0.0))), F.sum("minutes")
        ).alias("roster_carryover")
    )


def paired_games(rows: DataFrame, side_cols: list[str]) -> DataFrame:
    """Pair each game's home and road rows in one aggregation by ``game_id``.

    Keeps games with exactly two rows, one home and one not, of different
    teams.  Returns ``game_id``, ``h`` and ``a`` structs of ``side_cols``.
    Rows are dealt out by game first, so each crosses the network once and not
    as a half-filled pair.
    """
    agg = rows.repartition("game_id").groupBy("game_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("is_home").cast("int")).alias("_nh"),
        F.max_by(F.struct(*side_cols), F.col("is_home")).alias("h"),
        F.min_by(F.struct(*side_cols), F.col("is_home")).alias("a"),
    )
    return agg.filter(
        (F.col("_n") == 2) & (F.col("_nh") == 1) & (F.col("h.team_id") != F.col("a.team_id"))
    ).drop("_n", "_nh")


def game_features(team_form_rows: DataFrame, carryover: DataFrame, min_game_num: int = MIN_GAME_NUM,
                  rest_cap: int = REST_CAP) -> DataFrame:
    """One labelled row per game from both sides' pregame form.

    Both sides need ``game_num >= min_game_num``; rest is capped at
    ``rest_cap``; carryover is NULL when the team-season has none;
    ``home_win`` is 1, 0 or NULL.
    """
    side = ["team_id", "team", "season", "game_date", "game_num", "is_win",
            "form_win_pct", "form_margin", "season_win_pct", "rest_days"]
    p = paired_games(team_form_rows, side).filter(
        (F.col("h.game_num") >= min_game_num) & (F.col("a.game_num") >= min_game_num)
    )
    hc = carryover.select(
        F.col("team_id").alias("_ht"), F.col("season").alias("_hs"), F.col("roster_carryover").alias("home_roster_carryover")
    )
    ac = carryover.select(
        F.col("team_id").alias("_at"), F.col("season").alias("_as"), F.col("roster_carryover").alias("away_roster_carryover")
    )
    p = p.join(hc, (F.col("h.team_id") == F.col("_ht")) & (F.col("h.season") == F.col("_hs")), "left")
    p = p.join(ac, (F.col("a.team_id") == F.col("_at")) & (F.col("a.season") == F.col("_as")), "left")
    return p.select(
        "game_id",
        F.col("h.season").alias("season"),
        F.col("h.game_date").alias("game_date"),
        F.col("h.team_id").alias("home_team_id"),
        F.col("h.team").alias("home_team"),
        F.col("a.team_id").alias("away_team_id"),
        F.col("a.team").alias("away_team"),
        F.col("h.form_win_pct").alias("home_form_win_pct"),
        F.col("a.form_win_pct").alias("away_form_win_pct"),
        F.col("h.form_margin").alias("home_form_margin"),
        F.col("a.form_margin").alias("away_form_margin"),
        F.col("h.season_win_pct").alias("home_season_win_pct"),
        F.col("a.season_win_pct").alias("away_season_win_pct"),
        F.least(F.col("h.rest_days"), F.lit(rest_cap)).cast("long").alias("home_rest_days"),
        F.least(F.col("a.rest_days"), F.lit(rest_cap)).cast("long").alias("away_rest_days"),
        "home_roster_carryover",
        "away_roster_carryover",
        F.when(F.col("h.is_win"), F.lit(1)).when(~F.col("h.is_win"), F.lit(0)).cast("int").alias("home_win"),
    )


def impute_carryover(features: DataFrame, mean_rows: DataFrame | None = None) -> DataFrame:
    """Fill NULL carryover with that column's mean.

    By default the means are over all rows (every season, the test season
    included).  Pass ``mean_rows`` (a DataFrame with ``game_id``, such as the
    training rows of a split) to take the means over those games only, so no
    held-out game informs the fill.  The two means come from one aggregate
    used as a scalar subquery, so no join is needed.  A column with no values
    stays NULL.
    """
    basis = features if mean_rows is None else features.join(mean_rows.select("game_id").distinct(), "game_id", "left_semi")
    means = basis.agg(
        F.struct(F.avg("home_roster_carryover").alias("h"), F.avg("away_roster_carryover").alias("a"))
    ).scalar()
    cols = []
    for c in features.columns:
        if c == "home_roster_carryover":
            cols.append(F.coalesce(F.col(c), means.getField("h")).alias(c))
        elif c == "away_roster_carryover":
            cols.append(F.coalesce(F.col(c), means.getField("a")).alias(c))
        else:
            cols.append(F.col(c))
    return features.select(*cols)


def game_results(team_game: DataFrame) -> DataFrame:
    """One row per completed game: home and road sides with both scores."""
    p = paired_games(team_game, ["team_id", "season", "game_date", "pts"]).filter(
        F.col("h.pts").isNotNull() & F.col("a.pts").isNotNull()
    )
    return p.select(
        "game_id",
        F.col("h.season").alias("season"),
        F.col("h.game_date").alias("game_date"),
        F.col("h.team_id").alias("home_team_id"),
        F.col("a.team_id").alias("away_team_id"),
        F.col("h.pts").alias("home_pts"),
        F.col("a.pts").alias("away_pts"),
        (F.col("h.pts") > F.col("a.pts")).alias("home_win"),
    )


def carryover_by_team_season(imputed: DataFrame) -> DataFrame:
    """One home carryover value per (season, home team), NULLs left out."""
    return imputed.filter(F.col("home_roster_carryover").isNotNull()).groupBy("season", "home_team_id").agg(
        F.max("home_team").alias("home_team"), F.max("home_roster_carryover").alias("roster_carryover")
    )


def carryover_histogram(imputed: DataFrame, bins: int = 24) -> DataFrame:
    """Counts of team-season carryover in ``bins`` equal-width bins.

    Bins run from the minimum to the maximum (widened by 0.5 on each side
    when they are equal); the last bin is closed.  Empty bins are listed
    with ``n = 0``.  The range is a scalar subquery over the values.
    """
    vals = carryover_by_team_season(imputed)
    spark = imputed.sparkSession
    rng = vals.agg(F.min("roster_carryover").alias("lo0"), F.max("roster_carryover").alias("hi0")).select(
        F.struct(
            F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
            F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
        )
    ).scalar()
    lo, hi = rng.getField("lo"), rng.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    binned = vals.select(
        F.least(F.floor((F.col("roster_carryover") - lo) / width) + 1, F.lit(bins)).cast("long").alias("bin")
    ).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).withColumnRenamed("id", "bin").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_lo"),
        (lo + F.col("bin") * width).alias("bin_hi"),
    )
    return grid.join(binned, "bin", "left").select(
        "bin", "bin_lo", "bin_hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def carryover_extremes(imputed: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most stable and ``n`` most rebuilt team-seasons.

    Each tail is a top-``n`` sort with a limit, which Spark runs as a
    per-partition top-``n`` followed by a merge of ``n`` rows per partition.
    """
    vals = carryover_by_team_season(imputed)
    cols = ["season", F.col("home_team_id").alias("team_id"), F.col("home_team").alias("team"), "roster_carryover"]

    def tail(label: str, order) -> DataFrame:
        top = vals.orderBy(order, "season", "home_team_id").limit(n)
        w = Window.orderBy(order, "season", "home_team_id")
        return top.select(F.lit(label).alias("label"), F.row_number().over(w).cast("long").alias("rank"), *cols)

    return tail("most_stable", F.desc("roster_carryover")).unionByName(
        tail("most_rebuilt", F.asc("roster_carryover"))
    )

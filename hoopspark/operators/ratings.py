"""Power ratings: point margins adjusted for opponents and home advantage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopspark.session import work_dir


def team_power_ratings(game_results: DataFrame, tolerance: float = 1e-5, most_steps: int = 200) -> DataFrame:
    """Rate every club of every season so that rating differences and a home edge explain the margins.

    Per season, the ratings and ``home_edge`` minimize the squared errors of all games plus the squared
    ratings. For a given edge the ratings solve linear equations in which a club's row holds its games
    and how often it met each opponent; margins and home games are two right-hand sides, and the edge
    follows from both solutions. All seasons are solved together by conjugate gradients: a step is a
    join of the meetings with the present direction, so no task holds a whole season.

    Returns ``season, team_id, games, avg_margin, rating, opponents_rating, home_edge``.
    """
    margin = (F.col("home_pts") - F.col("away_pts")).cast("double")
    sides = [(("home_team_id", "away_team_id"), 1.0), (("away_team_id", "home_team_id"), -1.0)]
    both = F.explode(F.array(*(
        F.struct(F.col(own).alias("team_id"), F.col(other).alias("opponent_id"), (margin * sign).alias("margin"), F.lit(sign).alias("home"))
        for (own, other), sign in sides
    )))
    folder = work_dir(game_results.sparkSession, "ratings")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        frame.write.parquet(path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)

    met = game_results.select("season", both.alias("side")).groupBy("season", "side.team_id", "side.opponent_id").agg(
        F.count("*").alias("n"), F.sum("side.margin").alias("margin"), F.sum("side.home").alias("home")
    )
    met = stored(met, "met")
    clubs = met.groupBy("season", "team_id").agg(F.sum("n").alias("games"), *(F.sum(c).alias(c) for c in ("margin", "home")))
    # For each right-hand side: solution x, residual r and direction p; the residual is weighed by the club's games.
    weight = F.col("games") + 1
    state = clubs.select("*", *(c for side in ("margin", "home") for c in (
        F.lit(0.0).alias(f"x_{side}"), F.col(side).alias(f"r_{side}"), (F.col(side) / weight).alias(f"p_{side}")
    )))
    state, names = stored(state, "start"), ("margin", "home")

    def season_sums(frame: DataFrame, **terms: F.Column) -> DataFrame:
        return frame.groupBy("season").agg(*(F.sum(term).alias(name) for name, term in terms.items()))

    for step in range(most_steps):
        others = state.select("season", F.col("team_id").alias("opponent_id"), *(f"p_{s}" for s in names))
        pull = met.select("season", "team_id", "opponent_id", "n").join(others, ["season", "opponent_id"]).groupBy("season", "team_id").agg(
            *(F.sum(F.col("n") * F.col(f"p_{s}")).alias(f"pull_{s}") for s in names)
        )
        moved = stored(state.join(pull, ["season", "team_id"]).withColumns(
            {f"q_{s}": weight * F.col(f"p_{s}") - F.col(f"pull_{s}") for s in names}
        ).drop(*(f"pull_{s}" for s in names)), f"moved-{step}")
        sums = season_sums(
            moved, **{f"rr_{s}": F.col(f"r_{s}") ** 2 / weight for s in names}, **{f"pq_{s}": F.col(f"p_{s}") * F.col(f"q_{s}") for s in names}
        )
        length = {s: F.coalesce(F.try_divide(F.col(f"rr_{s}"), F.col(f"pq_{s}")), F.lit(0.0)) for s in names}
        moved = stored(moved.join(sums, "season").withColumns(
            {f"x_{s}": F.col(f"x_{s}") + length[s] * F.col(f"p_{s}") for s in names} | {f"r_{s}": F.col(f"r_{s}") - length[s] * F.col(f"q_{s}") for s in names}
        ).drop(*(f"{k}_{s}" for k in ("q", "pq") for s in names)), f"reached-{step}")
        if (moved.agg(F.max(F.greatest(*(F.abs(f"r_{s}") for s in names)))).first()[0] or 0.0) < tolerance:
            break
        sums = season_sums(moved, **{f"new_{s}": F.col(f"r_{s}") ** 2 / weight for s in names})
        state = moved.join(sums, "season").withColumns({
            f"p_{s}": F.col(f"r_{s}") / weight + F.coalesce(F.try_divide(F.col(f"new_{s}"), F.col(f"rr_{s}")), F.lit(0.0)) * F.col(f"p_{s}") for s in names
        }).drop(*(f"{k}_{s}" for k in ("rr", "new") for s in names))
    else:
        raise RuntimeError(f"no solution after {most_steps} steps")

    # Every game counts for both of its clubs.
    edges = season_sums(moved, n=F.col("games") / 2, known=F.col("home") * F.col("x_margin"), moving=F.col("home") * F.col("x_home"))
    home = game_results.groupBy("season").agg(F.sum(margin).alias("total"))
    edges = edges.join(home, "season").select(
        "season", F.coalesce(F.try_divide(F.col("total") - F.col("known"), F.col("n") - F.col("moving")), F.lit(0.0)).alias("home_edge")
    )
    rated = moved.join(edges, "season").select(
        "season", "team_id", "games", (F.col("margin") / F.col("games")).alias("avg_margin"),
        (F.col("x_margin") - F.col("home_edge") * F.col("x_home")).alias("rating"), "home_edge",
    )
    faced = met.join(rated.select("season", F.col("team_id").alias("opponent_id"), "rating"), ["season", "opponent_id"])
    faced = faced.groupBy("season", "team_id").agg((F.sum(F.col("n") * F.col("rating")) / F.sum("n")).alias("opponents_rating"))
    return rated.join(faced, ["season", "team_id"]).select(
        "season", "team_id", "games", "avg_margin", "rating", "opponents_rating", "home_edge"
    )

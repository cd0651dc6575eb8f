"""Power ratings against a direct solution of the least-squares problem."""

from __future__ import annotations

import numpy as np

from hoopspark.operators.ratings import team_power_ratings
from hoopspark.plans import core


def check(results):
    games = results.toPandas()
    found = team_power_ratings(results).toPandas().set_index(["season", "team_id"])
    assert len(found) == len(set(zip(games.season, games.home_team_id)) | set(zip(games.season, games.away_team_id)))
    for season, own in games.groupby("season"):
        clubs = {club: i for i, club in enumerate(sorted({*own.home_team_id, *own.away_team_id}))}
        home, away = own.home_team_id.map(clubs).to_numpy(), own.away_team_id.map(clubs).to_numpy()
        margin = (own.home_pts - own.away_pts).to_numpy(float)
        rows = np.zeros((len(own), len(clubs) + 1))
        rows[np.arange(len(own)), home] += 1
        rows[np.arange(len(own)), away] -= 1
        rows[:, -1] = 1
        penalty = np.diag([1.0] * len(clubs) + [0.0])
        solution = np.linalg.solve(rows.T @ rows + penalty, rows.T @ margin)
        for club, i in clubs.items():
            row = found.loc[season, club]
            played, sign = (home == i) | (away == i), np.where(home == i, 1, -1)
            assert row.games == played.sum()
            opponents = solution[np.where(home == i, away, home)[played]].mean()
            expected = [(margin * sign)[played].mean(), solution[i], opponents, solution[-1]]
            np.testing.assert_allclose(row[["avg_margin", "rating", "opponents_rating", "home_edge"]].astype(float), expected, atol=1e-3)


def test_ratings_solve_the_least_squares_problem(spark, odd):
    check(core.game_results(spark, odd))


def test_tiny_seasons(spark):
    schema = "game_id string, season string, home_team_id long, away_team_id long, home_pts long, away_pts long"
    check(spark.createDataFrame([("a", "1998-99", 1, 2, 90, 80), ("b", "1999-00", 1, 2, 90, 80), ("c", "1999-00", 2, 1, 95, 80), ("d", "1999-00", 3, 1, 70, 70)], schema))
    assert team_power_ratings(spark.createDataFrame([], schema)).isEmpty()

"""Reports: search laws, argument checks, tie-breaks."""

from __future__ import annotations

import unicodedata

import pytest

from hoopspark.operators import reports


def _ps(spark, rows):
    return spark.createDataFrame(rows, "player_id long, player_name string, season string, team_id long, team string, "
                                       "gp long, min_pg double, pts_pg double")


def test_search_ignores_case_accents_and_decomposition(spark):
    # Names made up for the test; one spelling is in decomposed form.
    composed, decomposed = "Ana Mari\u0107", unicodedata.normalize("NFD", "Ana Mari\u0107")
    assert composed != decomposed
    ps = _ps(spark, [(1, composed, "1999-00", 1, "T01", 50, 30.0, 10.0),
                     (1, decomposed, "1998-99", 1, "T01", 50, 30.0, 10.0),
                     (2, "Ødin Lund", "1999-00", 1, "T01", 50, 30.0, 9.0),
                     (3, "Zoe 50% Adler", "1998-99", 1, "T01", 50, 30.0, 9.0),
                     (4, "ΟΔΥΣΣΕΥΣ", "1998-99", 1, "T01", 50, 30.0, 9.0),
                     (5, "Bo", "1998-99", 1, "T01", 50, 30.0, 9.0)])
    names = reports.name_index(ps)
    got = [(r["player_id"], r["player_name"], r["latest_season"]) for r in reports.player_search(names, "MARIC").collect()]
    assert sorted(got) == sorted([(1, composed, "1999-00"), (1, decomposed, "1999-00")])
    assert reports.player_search(names, "odin").count() == 0
    assert reports.player_search(names, "ØDIN").count() == 1
    assert [r["player_id"] for r in reports.player_search(names, "marić").collect()] == [1, 1]
    assert [r["player_id"] for r in reports.player_search(names, "a_a").collect()] == [1, 1]
    # A fragment may end in a sigma that isn't the last letter of the name.
    for fragment, player in [("ΔΥΣ", 4), ("δυς", 4), ("υς", 4), ("bo", 5), ("e%ad", 3), ("0% a", 3)]:
        assert [r["player_id"] for r in reports.player_search(names, fragment).collect()] == [player]
    assert reports.player_search(names, "__").count() == 6 and reports.player_search(names, "___").count() == 5
    with pytest.raises(ValueError):
        reports.player_search(names, "a")
    with pytest.raises(ValueError):
        reports.player_search(names, "ana", limit=51)


def test_leaderboard_rejects_unknown_stats_and_breaks_ties_by_id(spark):
    ps = _ps(spark, [(3, "C", "1999-00", 1, "T01", 50, 30.0, 10.0), (2, "B", "1999-00", 1, "T01", 50, 30.0, 10.0),
                     (1, "A", "1999-00", 1, "T01", 20, 30.0, 30.0), (4, "D", "1998-99", 1, "T01", 60, 30.0, 40.0)])
    with pytest.raises(ValueError):
        reports.leaderboard(ps, "plus_minus")
    with pytest.raises(ValueError):
        reports.leaderboard(ps, "pts_pg", limit=0)
    got = [(r["rank"], r["player_id"]) for r in reports.leaderboard(ps, "pts_pg").collect()]
    assert got == [(1, 2), (2, 3)]


def test_directory_letter_is_folded_and_upper_case(spark):
    ps = _ps(spark, [(1, " émile Roux", "1999-00", 1, "T01", 5, 1.0, 1.0), (2, "Eva", "1999-00", 1, "T01", 5, 1.0, 1.0),
                     (3, "Øle", "1999-00", 1, "T01", 5, 1.0, 1.0)])
    got = {r["player_id"]: (r["letter"], r["position"]) for r in reports.player_directory(ps).collect()}
    assert got[1][0] == "E" and got[2][0] == "E" and got[3][0] == "Ø"
    assert sorted(v[1] for k, v in got.items() if v[0] == "E") == [1, 2]

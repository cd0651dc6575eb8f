"""Similarity: z-scores, exact blocked top-k against brute force, dossiers."""

from __future__ import annotations

import numpy as np


def _brute(t_ids, t, c_ids, c, k, metric):
    out = {}
    for i, tid in enumerate(t_ids):
        scores = []
        for j, cid in enumerate(c_ids):
            if cid == tid:
                continue
            if metric == "euclid":
                s = float(np.sqrt(((t[i] - c[j]) ** 2).sum()))
                key = round(s, 9)
            else:
                den = np.linalg.norm(t[i]) * np.linalg.norm(c[j])
                s = float(t[i] @ c[j] / den) if den > 0 else 0.0
                key = -round(s, 9)
            scores.append((key, cid, s))
        out[tid] = [cid for _, cid, _ in sorted(scores)[:k]]
    return out


def test_dossier_export_keeps_nulls_and_round_trips(spark, sf0001, tmp_path):
    import json
    from hoopspark.operators import dossier
    from hoopspark.plans.core import player_season
    from hoopspark.sources.export import export_and_reload
    d = dossier.scouting_dossier(player_season(spark, sf0001))
    back = export_and_reload(d, str(tmp_path / "dossiers"))
    assert sorted(map(str, back.collect())) == sorted(map(str, d.collect()))
    line = spark.read.text(str(tmp_path / "dossiers")).first()[0]
    doc = json.loads(line)
    assert set(doc) == {"player_id", "player_name", "seasons", "league", "neighbours"}
    assert all(set(s) == {"season", "team", "gp", "pts_pg", "reb_pg", "ast_pg", "ts_pct", "usg_pct", "net_rating"}
               for s in doc["seasons"])


def test_json_records_parse_back_to_the_row(spark, sf0001):
    import json
    from hoopspark.plans.core import team_season
    from hoopspark.plans.warehouse import json_records
    rows = {(r["team_id"], r["season"]): r.asDict() for r in team_season(spark, sf0001).collect()}
    recs = json_records(spark, sf0001).collect()
    assert len(recs) == len(rows)
    for r in recs:
        doc = json.loads(r["json"])
        assert len(doc) == 24
        assert doc == rows[(r["team_id"], r["season"])]

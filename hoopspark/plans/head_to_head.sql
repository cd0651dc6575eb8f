-- Season record between every two teams that met, keyed by the lower team id.
WITH gr AS ({game_results}),
g AS (
  SELECT season, least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
         CASE WHEN home_team_id < away_team_id THEN home_pts - away_pts ELSE away_pts - home_pts END AS m
  FROM gr
), a AS (
  SELECT season, team_a, team_b, count(*) AS games, count(*) FILTER (WHERE m > 0) AS a_wins,
         count(*) FILTER (WHERE m < 0) AS b_wins, avg(m::DOUBLE) AS am
  FROM g GROUP BY season, team_a, team_b
)
SELECT season, team_a, team_b, CAST(games AS BIGINT) AS games, CAST(a_wins AS BIGINT) AS a_wins,
       CAST(b_wins AS BIGINT) AS b_wins, sign(am) * floor(abs(am) * 10 + 0.5) / 10 + 0.0 AS a_avg_margin
FROM a

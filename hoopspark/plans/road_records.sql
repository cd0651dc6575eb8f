-- Road records ranked per season, with the abbreviation of the team's latest game.
WITH tg AS ({team_game}), a AS (
  SELECT team_id, season,
         count(*) FILTER (WHERE NOT is_home) AS gp,
         count(*) FILTER (WHERE NOT is_home AND is_win) AS w,
         arg_max(team, game_date::VARCHAR || ' ' || game_id) AS team
  FROM tg GROUP BY team_id, season
), b AS (
  SELECT *, sign(w / gp) * floor(abs(w / gp) * 1000 + 0.5) / 1000 + 0.0 AS win_pct FROM a WHERE gp > 0
)
SELECT season,
       CAST(row_number() OVER (PARTITION BY season ORDER BY w DESC, win_pct DESC, team_id) AS BIGINT) AS rank,
       team_id, team, CAST(gp AS BIGINT) AS gp, CAST(w AS BIGINT) AS w, win_pct
FROM b

-- Clean team-season view: current base and advanced rows with the team abbreviation.
WITH b AS (
  SELECT * FROM team_season_base
  QUALIFY row_number() OVER (PARTITION BY TEAM_ID, SEASON ORDER BY EXTRACTED_AT DESC) = 1
), a AS (
  SELECT * FROM team_season_advanced
  QUALIFY row_number() OVER (PARTITION BY TEAM_ID, SEASON ORDER BY EXTRACTED_AT DESC) = 1
)
SELECT b.TEAM_ID AS team_id, b.TEAM_NAME AS team_name, t.abbreviation AS team, b.SEASON AS season,
       b.GP AS gp, b.W AS w, b.L AS l, b.W_PCT AS win_pct,
       sign(b.PTS / nullif(b.GP, 0)) * floor(abs(b.PTS / nullif(b.GP, 0)) * 10 + 0.5) / 10 + 0.0 AS pts_pg,
       sign(b.REB / nullif(b.GP, 0)) * floor(abs(b.REB / nullif(b.GP, 0)) * 10 + 0.5) / 10 + 0.0 AS reb_pg,
       sign(b.AST / nullif(b.GP, 0)) * floor(abs(b.AST / nullif(b.GP, 0)) * 10 + 0.5) / 10 + 0.0 AS ast_pg,
       sign(b.TOV / nullif(b.GP, 0)) * floor(abs(b.TOV / nullif(b.GP, 0)) * 10 + 0.5) / 10 + 0.0 AS tov_pg,
       a.OFF_RATING AS off_rating, a.DEF_RATING AS def_rating, a.NET_RATING AS net_rating,
       a.PACE AS pace, a.EFG_PCT AS efg_pct, a.TS_PCT AS ts_pct, a.OREB_PCT AS oreb_pct,
       a.DREB_PCT AS dreb_pct, a.REB_PCT AS reb_pct, a.TM_TOV_PCT AS tov_pct,
       a.AST_PCT AS ast_pct, a.PIE AS pie
FROM b
JOIN a ON a.TEAM_ID = b.TEAM_ID AND a.SEASON = b.SEASON
JOIN teams t ON t.id = b.TEAM_ID

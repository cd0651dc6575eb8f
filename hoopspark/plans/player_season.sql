-- Clean player-season view: current base and advanced rows joined, per-game averages.
WITH b AS (
  SELECT * FROM player_season_base
  QUALIFY row_number() OVER (PARTITION BY PLAYER_ID, SEASON ORDER BY EXTRACTED_AT DESC) = 1
), a AS (
  SELECT * FROM player_season_advanced
  QUALIFY row_number() OVER (PARTITION BY PLAYER_ID, SEASON ORDER BY EXTRACTED_AT DESC) = 1
)
SELECT b.PLAYER_ID AS player_id, b.PLAYER_NAME AS player_name, b.TEAM_ID AS team_id,
       b.TEAM_ABBREVIATION AS team, b.SEASON AS season, b.AGE AS age, b.GP AS gp,
       b.W_PCT AS win_pct,
       sign(b.MIN / b.GP) * floor(abs(b.MIN / b.GP) * 10 + 0.5) / 10 + 0.0 AS min_pg,
       sign(b.PTS / b.GP) * floor(abs(b.PTS / b.GP) * 10 + 0.5) / 10 + 0.0 AS pts_pg,
       sign(b.REB / b.GP) * floor(abs(b.REB / b.GP) * 10 + 0.5) / 10 + 0.0 AS reb_pg,
       sign(b.AST / b.GP) * floor(abs(b.AST / b.GP) * 10 + 0.5) / 10 + 0.0 AS ast_pg,
       sign(b.STL / b.GP) * floor(abs(b.STL / b.GP) * 10 + 0.5) / 10 + 0.0 AS stl_pg,
       sign(b.BLK / b.GP) * floor(abs(b.BLK / b.GP) * 10 + 0.5) / 10 + 0.0 AS blk_pg,
       sign(b.TOV / b.GP) * floor(abs(b.TOV / b.GP) * 10 + 0.5) / 10 + 0.0 AS tov_pg,
       b.FG_PCT AS fg_pct, b.FG3_PCT AS fg3_pct, b.FT_PCT AS ft_pct,
       sign(b.FG3A / b.GP) * floor(abs(b.FG3A / b.GP) * 10 + 0.5) / 10 + 0.0 AS fg3a_pg,
       a.TS_PCT AS ts_pct, a.EFG_PCT AS efg_pct, a.USG_PCT AS usg_pct,
       a.OFF_RATING AS off_rating, a.DEF_RATING AS def_rating, a.NET_RATING AS net_rating,
       a.AST_PCT AS ast_pct, a.REB_PCT AS reb_pct, a.PIE AS pie, b.TEAM_COUNT AS team_count
FROM b JOIN a ON a.PLAYER_ID = b.PLAYER_ID AND a.TEAM_ID = b.TEAM_ID AND a.SEASON = b.SEASON
WHERE b.GP > 0

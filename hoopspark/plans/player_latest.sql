-- Each player's row of the greatest season.
SELECT player_id, season, team, pts_pg, reb_pg, ast_pg, ts_pct, usg_pct
FROM ({player_season}) ps
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY season DESC) = 1

-- Career rows under the name of the latest season's row.
SELECT player_id,
       arg_max(player_name, season) OVER (PARTITION BY player_id) AS display_name,
       season,
       CAST(row_number() OVER (PARTITION BY player_id ORDER BY season) AS BIGINT) AS season_number,
       team, gp, pts_pg, reb_pg, ast_pg, ts_pct, usg_pct
FROM ({player_season}) ps

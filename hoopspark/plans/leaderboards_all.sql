-- Top ten of every season in each of the eleven statistics, among players with 40+ games.
WITH ps AS ({player_season}), long AS (
  UNPIVOT (SELECT season, player_id, player_name, team, gp, pts_pg, reb_pg, ast_pg, stl_pg, blk_pg,
                  ts_pct, efg_pct, usg_pct, net_rating, pie, fg3a_pg FROM ps WHERE gp >= 40)
  ON pts_pg, reb_pg, ast_pg, stl_pg, blk_pg, ts_pct, efg_pct, usg_pct, net_rating, pie, fg3a_pg
  INTO NAME stat VALUE value
)
SELECT season, stat,
       CAST(row_number() OVER (PARTITION BY season, stat ORDER BY value DESC, player_id) AS BIGINT) AS rank,
       player_id, player_name, team, gp, value::DOUBLE AS value
FROM long
WHERE value IS NOT NULL
QUALIFY rank <= 10

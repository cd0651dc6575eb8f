-- The latest season's two leading scorers side by side over ten statistics.
WITH ps AS ({player_season}),
top2 AS (
  SELECT player_id, row_number() OVER (ORDER BY pts_pg DESC NULLS LAST, player_id) AS rk
  FROM ps WHERE season = (SELECT max(season) FROM ps) AND gp >= 1
  QUALIFY rk <= 2
),
long AS (
  UNPIVOT (SELECT player_id, season, pts_pg, reb_pg, ast_pg, stl_pg, blk_pg, min_pg, ts_pct, usg_pct, net_rating, pie
           FROM ps WHERE season = (SELECT max(season) FROM ps))
  ON pts_pg, reb_pg, ast_pg, stl_pg, blk_pg, min_pg, ts_pct, usg_pct, net_rating, pie
  INTO NAME stat VALUE value
)
SELECT a.stat, a.value::DOUBLE AS a_value, b.value::DOUBLE AS b_value, (a.value - b.value)::DOUBLE AS diff
FROM long a JOIN long b ON a.stat = b.stat
WHERE a.player_id = (SELECT player_id FROM top2 WHERE rk = 1) AND b.player_id = (SELECT player_id FROM top2 WHERE rk = 2)

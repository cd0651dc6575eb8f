-- z-scores per season and feature over the qualified pool, NULL as 0, constant features as 0.
WITH raw AS (
  SELECT player_id, season,
         [coalesce(min_pg, 0.0), coalesce(pts_pg, 0.0), coalesce(reb_pg, 0.0), coalesce(ast_pg, 0.0),
          coalesce(stl_pg, 0.0), coalesce(blk_pg, 0.0), coalesce(tov_pg, 0.0), coalesce(fg3a_pg, 0.0),
          coalesce(fg_pct, 0.0), coalesce(fg3_pct, 0.0), coalesce(ft_pct, 0.0), coalesce(ts_pct, 0.0),
          coalesce(usg_pct, 0.0), coalesce(ast_pct, 0.0), coalesce(reb_pct, 0.0)]::DOUBLE[] AS x
  FROM ({player_season}) ps WHERE gp >= 20 AND min_pg >= 15.0
), long AS (
  SELECT player_id, season, i, x[i] AS v FROM raw, range(1, 16) r(i)
), z AS (
  SELECT player_id, season, i,
         CASE WHEN min(v) OVER s = max(v) OVER s THEN 0.0
              ELSE (v - avg(v) OVER s) / stddev_pop(v) OVER s END AS zv
  FROM long WINDOW s AS (PARTITION BY season, i)
)
SELECT player_id, season, list(zv ORDER BY i) AS z FROM z GROUP BY player_id, season

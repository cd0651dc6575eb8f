-- League means per season over players with 40+ games; points averaged as exact tenths.
WITH a AS (
  SELECT season, count(*) AS players,
         sum(CAST(round(pts_pg * 10) AS BIGINT)) / (10.0::DOUBLE * count(pts_pg)) AS p,
         avg(ts_pct) AS t, avg(usg_pct) AS u
  FROM ({player_season}) ps WHERE gp >= 40 GROUP BY season
)
SELECT season, CAST(players AS BIGINT) AS players,
       sign(p) * floor(abs(p) * 10 + 0.5) / 10 + 0.0 AS avg_pts_pg,
       sign(t) * floor(abs(t) * 1000 + 0.5) / 1000 + 0.0 AS avg_ts_pct,
       sign(u) * floor(abs(u) * 1000 + 0.5) / 1000 + 0.0 AS avg_usg_pct
FROM a

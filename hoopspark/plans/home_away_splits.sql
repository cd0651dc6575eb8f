-- Home and road record per team and season.
WITH tg AS ({team_game}), a AS (
  SELECT team_id, season, CASE WHEN is_home THEN 'home' ELSE 'away' END AS venue,
         count(*) AS gp, count(*) FILTER (WHERE is_win) AS w,
         avg(pts::DOUBLE) AS p, avg(plus_minus::DOUBLE) AS m
  FROM tg GROUP BY ALL
)
SELECT team_id, season, venue, CAST(gp AS BIGINT) AS gp, CAST(w AS BIGINT) AS w,
       sign(p) * floor(abs(p) * 10 + 0.5) / 10 + 0.0 AS pts_pg,
       sign(m) * floor(abs(m) * 10 + 0.5) / 10 + 0.0 AS avg_margin
FROM a

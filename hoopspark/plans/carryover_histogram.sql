-- Team-season carryover counted in 24 equal-width bins between its minimum and maximum.
WITH gf AS ({game_features_imputed}),
v AS (SELECT season, home_team_id, max(home_roster_carryover) AS x FROM gf
      WHERE home_roster_carryover IS NOT NULL GROUP BY season, home_team_id),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT CAST(least(floor((x - lo) / ((hi - lo) / 24.0)) + 1, 24) AS BIGINT) AS bin FROM v, r)
SELECT CAST(g.bin AS BIGINT) AS bin, r.lo + (g.bin - 1) * ((r.hi - r.lo) / 24.0) AS bin_lo,
       r.lo + g.bin * ((r.hi - r.lo) / 24.0) AS bin_hi, CAST(count(b.bin) AS BIGINT) AS n
FROM range(1, 25) g(bin) CROSS JOIN r LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, r.lo, r.hi

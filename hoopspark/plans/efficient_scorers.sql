-- Best true shooting per season among players with 40+ games and usage of at least 0.30.
SELECT season,
       CAST(row_number() OVER (PARTITION BY season ORDER BY ts_pct DESC, player_id) AS BIGINT) AS rank,
       player_id, player_name, team, gp, usg_pct, ts_pct, pts_pg
FROM ({player_season}) ps
WHERE gp >= 40 AND usg_pct >= 0.30 AND ts_pct IS NOT NULL
QUALIFY rank <= 10

-- Latest season's top ten in points per game among players with 40+ games.
WITH ps AS ({player_season})
SELECT CAST(row_number() OVER (ORDER BY pts_pg DESC NULLS LAST, player_id) AS BIGINT) AS rank,
       player_id, player_name, team, season, gp, min_pg, pts_pg AS value
FROM ps
WHERE season = (SELECT max(season) FROM ps) AND gp >= 40
ORDER BY pts_pg DESC NULLS LAST, player_id
LIMIT 10

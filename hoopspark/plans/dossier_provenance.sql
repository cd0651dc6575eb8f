-- Seasons of each player's career rows and the names of up to four peers of the latest season.
WITH ps AS ({player_season}), sp AS ({similar_players_latest}),
s AS (SELECT player_id, list(season ORDER BY season) AS seasons FROM ps GROUP BY player_id),
n AS (SELECT target_id, list(player_name ORDER BY rank) AS names FROM sp WHERE rank <= 4 GROUP BY target_id)
SELECT s.player_id, s.seasons, coalesce(n.names, []::VARCHAR[]) AS neighbours
FROM s LEFT JOIN n ON n.target_id = s.player_id

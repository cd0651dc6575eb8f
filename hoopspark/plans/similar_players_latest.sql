-- Neighbour lists of each player's own latest season only.
WITH sp AS ({similar_players}), ps AS ({player_season}),
lt AS (SELECT player_id, max(season) AS s FROM ps GROUP BY player_id)
SELECT sp.* FROM sp JOIN lt ON lt.player_id = sp.target_id AND lt.s = sp.season

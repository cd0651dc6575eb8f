-- Players of the latest season overall.
WITH ps AS ({player_season})
SELECT player_id, player_name, team_id, team FROM ps WHERE season = (SELECT max(season) FROM ps)

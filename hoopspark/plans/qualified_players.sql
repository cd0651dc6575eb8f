-- Player-seasons with 20+ games and 15.0+ rounded minutes per game.
SELECT player_id, season, player_name, team, gp, min_pg
FROM ({player_season}) ps WHERE gp >= 20 AND min_pg >= 15.0

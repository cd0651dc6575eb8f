-- Row count of each of the seven feed tables.
SELECT 'teams' AS "table", CAST(count(*) AS BIGINT) AS rows FROM teams
UNION ALL SELECT 'players', count(*) FROM players
UNION ALL SELECT 'team_season_base', count(*) FROM team_season_base
UNION ALL SELECT 'team_season_advanced', count(*) FROM team_season_advanced
UNION ALL SELECT 'player_season_base', count(*) FROM player_season_base
UNION ALL SELECT 'player_season_advanced', count(*) FROM player_season_advanced
UNION ALL SELECT 'game_logs', count(*) FROM game_logs

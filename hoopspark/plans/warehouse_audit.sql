-- Violations of each warehouse invariant in the raw tables (all seven present).
SELECT 'missing_table' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'game_rows', count(*) FROM (SELECT GAME_ID FROM game_logs GROUP BY GAME_ID HAVING count(*) <> 2)
UNION ALL SELECT 'null_rating', count(*) FROM team_season_advanced
  WHERE OFF_RATING IS NULL OR DEF_RATING IS NULL OR NET_RATING IS NULL
UNION ALL SELECT 'player_season_dup', count(*) FROM (SELECT 1 FROM player_season_base GROUP BY PLAYER_ID, SEASON HAVING count(*) > 1)
UNION ALL SELECT 'team_season_dup', count(*) FROM (SELECT 1 FROM team_season_base GROUP BY TEAM_ID, SEASON HAVING count(*) > 1)
UNION ALL SELECT 'team_count', count(*) FROM (
  SELECT 1 FROM (SELECT SEASON, count(DISTINCT TEAM_ID) AS nb FROM team_season_base GROUP BY SEASON) b
  FULL JOIN (SELECT SEASON, count(DISTINCT TEAM_ID) AS na FROM team_season_advanced GROUP BY SEASON) a ON a.SEASON = b.SEASON
  WHERE nb IS NULL OR na IS NULL OR nb <> na
)

-- Row count of each clean view.
SELECT 'v_player_season' AS view, CAST(count(*) AS BIGINT) AS rows FROM ({player_season}) a
UNION ALL SELECT 'v_team_season', count(*) FROM ({team_season}) b
UNION ALL SELECT 'v_team_game', count(*) FROM ({team_game}) c

-- Each season's checks, and what a warehouse that starts empty holds of it afterwards.
WITH landed AS (
  SELECT SEASON AS season FROM team_season_base UNION ALL SELECT SEASON FROM team_season_advanced
  UNION ALL SELECT SEASON FROM player_season_base UNION ALL SELECT SEASON FROM player_season_advanced
  UNION ALL SELECT SEASON FROM game_logs
), games AS (
  SELECT season, count(*) AS bad FROM (
    SELECT SEASON AS season, GAME_ID FROM game_logs GROUP BY ALL HAVING count(DISTINCT TEAM_ID) <> 2
  ) GROUP BY season
), ratings AS (
  SELECT season, count(*) AS bad FROM (
    SELECT SEASON AS season, TEAM_ID, arg_max(GP > 0 AND (OFF_RATING IS NULL OR DEF_RATING IS NULL), EXTRACTED_AT) AS missing
    FROM team_season_advanced GROUP BY ALL
  ) WHERE missing GROUP BY season
), published AS (
  SELECT l.season, coalesce(any_value(g.bad), 0) AS bad_games, coalesce(any_value(r.bad), 0) AS missing_ratings, count(*) AS n
  FROM landed l LEFT JOIN games g ON g.season = l.season LEFT JOIN ratings r ON r.season = l.season GROUP BY l.season
)
SELECT season, bad_games, missing_ratings, bad_games + missing_ratings = 0 AS published,
       CASE WHEN bad_games + missing_ratings = 0 THEN n ELSE 0 END AS stored_rows,
       CASE WHEN bad_games + missing_ratings = 0 THEN (SELECT count(*) FROM ({team_game}) t WHERE t.season = p.season) ELSE 0 END AS view_rows
FROM published p

-- Reported games, wins and losses against counts from the current game-log rows.
WITH g AS (
  SELECT * FROM game_logs
  QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY EXTRACTED_AT DESC) = 1
), logs AS (
  SELECT TEAM_ID, SEASON, count(WL) AS log_gp, count(*) FILTER (WHERE WL = 'W') AS log_w,
         count(*) FILTER (WHERE WL = 'L') AS log_l
  FROM g GROUP BY TEAM_ID, SEASON
), r AS (SELECT DISTINCT TEAM_ID, SEASON, GP, W, L FROM team_season_base)
SELECT r.TEAM_ID AS team_id, r.SEASON AS season, r.GP AS gp, r.W AS w, r.L AS l,
       CAST(coalesce(log_gp, 0) AS BIGINT) AS log_gp, CAST(coalesce(log_w, 0) AS BIGINT) AS log_w,
       CAST(coalesce(log_l, 0) AS BIGINT) AS log_l,
       r.GP = coalesce(log_gp, 0) AND r.W = coalesce(log_w, 0) AND r.L = coalesce(log_l, 0) AS matches
FROM r LEFT JOIN logs ON logs.TEAM_ID = r.TEAM_ID AND logs.SEASON = r.SEASON

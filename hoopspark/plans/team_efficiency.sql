-- Efficiency ratings, pace and shooting per club and season, over games with two complete box scores.
WITH logs AS (
  SELECT *, FGA - OREB + TOV + 0.44::DOUBLE * FTA AS possessions,
         PTS + FGM + FGA + FG3M + FTA + OREB + TOV IS NOT NULL AS complete
  FROM (SELECT * FROM game_logs QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY EXTRACTED_AT DESC) = 1)
), counted AS (
  SELECT GAME_ID FROM logs GROUP BY GAME_ID HAVING count(*) = 2 AND bool_and(complete)
), sums AS (
  SELECT own.TEAM_ID AS team_id, own.SEASON AS season, count(*) AS games,
         100.0 * sum(own.PTS) / nullif(sum(own.possessions), 0) AS off_rating,
         100.0 * sum(other.PTS) / nullif(sum(other.possessions), 0) AS def_rating,
         sum(own.possessions) / count(*) AS pace,
         (sum(own.FGM) + 0.5::DOUBLE * sum(own.FG3M)) / nullif(sum(own.FGA), 0) AS efg_pct,
         sum(own.PTS) / nullif(2 * (sum(own.FGA) + 0.44::DOUBLE * sum(own.FTA)), 0) AS ts_pct
  FROM logs own JOIN counted USING (GAME_ID) JOIN logs other ON other.GAME_ID = own.GAME_ID AND other.TEAM_ID <> own.TEAM_ID
  GROUP BY own.TEAM_ID, own.SEASON
)
SELECT team_id, season, games, off_rating, def_rating, off_rating - def_rating AS net_rating, pace, efg_pct, ts_pct FROM sums

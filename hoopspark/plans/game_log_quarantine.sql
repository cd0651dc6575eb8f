-- Status of every current team-game row: the first failed rule of its game, or accepted.
WITH g AS (
  SELECT * FROM game_logs
  QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY EXTRACTED_AT DESC) = 1
), t AS (
  SELECT g.*, k.id IS NOT NULL AS known FROM g LEFT JOIN (SELECT DISTINCT id FROM teams) k ON k.id = g.TEAM_ID
), per AS (
  SELECT GAME_ID,
         CASE WHEN max(CASE WHEN WL IS NULL OR PTS IS NULL THEN 1 ELSE 0 END) = 1 THEN 'incomplete'
              WHEN count(*) <> 2 THEN 'side_count'
              WHEN sum(CASE WHEN contains(MATCHUP, ' vs. ') THEN 1 ELSE 0 END) <> 1 THEN 'no_home'
              WHEN count(DISTINCT WL) = 1 THEN 'same_result'
              WHEN min(CASE WHEN known THEN 1 ELSE 0 END) = 0 THEN 'unknown_team' END AS reason
  FROM t GROUP BY GAME_ID
)
SELECT t.GAME_ID AS game_id, t.TEAM_ID AS team_id, t.SEASON AS season,
       CASE WHEN per.reason IS NULL THEN 'accepted' ELSE 'quarantined' END AS status, per.reason
FROM t JOIN per ON per.GAME_ID = t.GAME_ID

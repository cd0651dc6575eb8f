-- Typed team-game view over the current game-log rows.
WITH g AS (
  SELECT * FROM game_logs
  QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY EXTRACTED_AT DESC) = 1
)
SELECT GAME_ID AS game_id, SEASON AS season, CAST(GAME_DATE AS DATE) AS game_date,
       TEAM_ID AS team_id, TEAM_ABBREVIATION AS team, MATCHUP AS matchup,
       contains(MATCHUP, ' vs. ') AS is_home, (WL = 'W') AS is_win,
       PTS AS pts, PLUS_MINUS AS plus_minus, FG_PCT AS fg_pct, FG3M AS fg3m, REB AS reb,
       AST AS ast, TOV AS tov
FROM g

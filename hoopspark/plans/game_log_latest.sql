-- Current row of every (GAME_ID, TEAM_ID): greatest EXTRACTED_AT, columns in lower case.
SELECT SEASON_ID AS season_id, TEAM_ID AS team_id, TEAM_ABBREVIATION AS team_abbreviation,
       TEAM_NAME AS team_name, GAME_ID AS game_id, GAME_DATE AS game_date, MATCHUP AS matchup,
       WL AS wl, MIN AS min, FGM AS fgm, FGA AS fga, FG_PCT AS fg_pct, FG3M AS fg3m, FG3A AS fg3a,
       FG3_PCT AS fg3_pct, FTM AS ftm, FTA AS fta, FT_PCT AS ft_pct, OREB AS oreb, DREB AS dreb,
       REB AS reb, AST AS ast, STL AS stl, BLK AS blk, TOV AS tov, PF AS pf, PTS AS pts,
       PLUS_MINUS AS plus_minus, VIDEO_AVAILABLE AS video_available, SEASON AS season,
       EXTRACTED_AT AS extracted_at
FROM game_logs
QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY EXTRACTED_AT DESC) = 1

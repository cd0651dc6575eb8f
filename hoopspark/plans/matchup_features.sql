-- Same-league fixtures of teams active in the latest season with both teams' current form.
WITH ts AS ({team_season}), cf AS ({current_form}),
active AS (SELECT DISTINCT team_id FROM ts WHERE season = (SELECT max(season) FROM ts)),
lg AS (SELECT t.id AS team_id, t.league_id FROM teams t JOIN active a ON a.team_id = t.id WHERE t.league_id IS NOT NULL),
fx AS (SELECT h.team_id AS home_team_id, a.team_id AS away_team_id FROM lg h JOIN lg a
       ON h.league_id = a.league_id AND h.team_id <> a.team_id),
j AS (
  SELECT fx.*, hc.team_id AS hid, ac.team_id AS aid,
         hc.form_win_pct AS hw, ac.form_win_pct AS aw, hc.form_margin AS hm, ac.form_margin AS am,
         hc.season_win_pct AS hs, ac.season_win_pct AS aws, hc.season AS hseason, ac.season AS aseason
  FROM fx LEFT JOIN cf hc ON hc.team_id = fx.home_team_id LEFT JOIN cf ac ON ac.team_id = fx.away_team_id
), k AS (
  SELECT *, CASE WHEN home_team_id = away_team_id THEN 'same_team'
                 WHEN hid IS NULL OR aid IS NULL THEN 'no_games' ELSE 'ok' END AS status FROM j
)
SELECT home_team_id, away_team_id, status,
       CASE WHEN status = 'ok' THEN hw END AS home_form_win_pct, CASE WHEN status = 'ok' THEN aw END AS away_form_win_pct,
       CASE WHEN status = 'ok' THEN hm END AS home_form_margin, CASE WHEN status = 'ok' THEN am END AS away_form_margin,
       CASE WHEN status = 'ok' THEN hs END AS home_season_win_pct, CASE WHEN status = 'ok' THEN aws END AS away_season_win_pct,
       CAST(2 AS BIGINT) AS home_rest_days, CAST(2 AS BIGINT) AS away_rest_days,
       CASE WHEN status = 'ok' THEN hseason END AS home_season, CASE WHEN status = 'ok' THEN aseason END AS away_season
FROM k

-- Games with exactly one home and one road side, both experienced: gather each game's sides, then spread them into columns.
WITH games AS (
  SELECT game_id, list(form) FILTER (WHERE form.is_home) AS home, list(form) FILTER (WHERE NOT form.is_home) AS road
  FROM (SELECT game_id, f AS form FROM ({team_form}) f)
  GROUP BY game_id
), sides AS (
  SELECT game_id, home[1] AS h, road[1] AS r
  FROM games
  WHERE len(home) = 1 AND len(road) = 1
), kept AS (SELECT roster_carryover AS share, team_id, season FROM ({roster_carryover}) c)
SELECT game_id, h.season AS season, h.game_date AS game_date,
       h.team_id AS home_team_id, h.team AS home_team, r.team_id AS away_team_id, r.team AS away_team,
       h.form_win_pct AS home_form_win_pct, r.form_win_pct AS away_form_win_pct,
       h.form_margin AS home_form_margin, r.form_margin AS away_form_margin,
       h.season_win_pct AS home_season_win_pct, r.season_win_pct AS away_season_win_pct,
       least(h.rest_days, 7) AS home_rest_days, least(r.rest_days, 7) AS away_rest_days,
       (SELECT max(share) FROM kept k WHERE k.team_id = sides.h.team_id AND k.season = sides.h.season) AS home_roster_carryover,
       (SELECT max(share) FROM kept k WHERE k.team_id = sides.r.team_id AND k.season = sides.r.season) AS away_roster_carryover,
       CAST(h.is_win AS INTEGER) AS home_win
FROM sides
WHERE h.team_id <> r.team_id AND h.game_num >= 6 AND r.game_num >= 6

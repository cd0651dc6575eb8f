-- Game features with NULL carryover replaced by each column's mean over all rows.
WITH gf AS ({game_features})
SELECT game_id, season, game_date, home_team_id, home_team, away_team_id, away_team,
       home_form_win_pct, away_form_win_pct, home_form_margin, away_form_margin,
       home_season_win_pct, away_season_win_pct, home_rest_days, away_rest_days,
       coalesce(home_roster_carryover, (SELECT avg(home_roster_carryover) FROM gf)) AS home_roster_carryover,
       coalesce(away_roster_carryover, (SELECT avg(away_roster_carryover) FROM gf)) AS away_roster_carryover,
       home_win
FROM gf

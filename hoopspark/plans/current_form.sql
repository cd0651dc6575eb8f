-- Each club's games of its last season as one list, newest first, and averages over the list and its first ten.
WITH seasons AS (
  SELECT team_id, season, list(struct_pack(team, won := CASE WHEN is_win THEN 1.0 ELSE 0.0 END, plus_minus) ORDER BY game_date DESC, game_id DESC) AS played
  FROM ({team_game}) GROUP BY team_id, season
), newest AS (
  SELECT team_id, max(season) AS season, arg_max(played, season) AS played FROM seasons GROUP BY team_id
)
SELECT team_id, played[1].team AS team, season, len(played) AS games,
       round(list_avg([CAST(g.won AS DOUBLE) FOR g IN played[1:10]]), 3) AS form_win_pct,
       round(list_avg([CAST(g.plus_minus AS DOUBLE) FOR g IN played[1:10]]), 2) AS form_margin,
       round(list_avg([CAST(g.won AS DOUBLE) FOR g IN played]), 3) AS season_win_pct
FROM newest

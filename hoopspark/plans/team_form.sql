-- Each game with what was known before it: the same team's earlier games of the season, looked up and summarized.
WITH numbered AS (
  SELECT tg.*, row_number() OVER (PARTITION BY team_id, season ORDER BY game_date, game_id) AS place
  FROM ({team_game}) tg
), summarized AS (
  SELECT now.game_id, now.team_id, count(past.place) + 1 AS game_num,
         avg(CASE WHEN past.is_win THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) FILTER (WHERE past.place >= now.place - 10) AS form_win_pct,
         avg(past.plus_minus::DOUBLE) FILTER (WHERE past.place >= now.place - 10) AS form_margin,
         avg(CASE WHEN past.is_win THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) FILTER (WHERE past.place IS NOT NULL) AS season_win_pct,
         max(past.game_date) AS last_date
  FROM numbered now
  LEFT JOIN numbered past ON past.team_id = now.team_id AND past.season = now.season AND past.place < now.place
  GROUP BY now.game_id, now.team_id
)
SELECT n.game_id, n.season, n.game_date, n.team_id, n.team, n.is_home, n.is_win, s.game_num,
       s.form_win_pct, s.form_margin, s.season_win_pct,
       CAST(coalesce(date_diff('day', s.last_date, n.game_date), 3) AS BIGINT) AS rest_days
FROM numbered n JOIN summarized s ON s.game_id = n.game_id AND s.team_id = n.team_id

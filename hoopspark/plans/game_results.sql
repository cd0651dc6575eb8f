-- Completed games with exactly one home row and one road row of another team.
WITH tg AS ({team_game}),
pairs AS (
  SELECT game_id FROM tg GROUP BY game_id
  HAVING count(*) = 2 AND sum(CASE WHEN is_home THEN 1 ELSE 0 END) = 1
)
SELECT h.game_id, h.season, h.game_date, h.team_id AS home_team_id, a.team_id AS away_team_id,
       h.pts AS home_pts, a.pts AS away_pts, h.pts > a.pts AS home_win
FROM pairs p
JOIN tg h ON h.game_id = p.game_id AND h.is_home
JOIN tg a ON a.game_id = p.game_id AND NOT a.is_home AND a.team_id <> h.team_id
WHERE h.pts IS NOT NULL AND a.pts IS NOT NULL

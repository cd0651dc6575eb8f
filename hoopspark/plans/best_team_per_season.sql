-- Highest net rating per season, ties by lower team id.
SELECT season, team_id, team AS best_team, w, l, net_rating
FROM ({team_season}) ts
WHERE net_rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season ORDER BY net_rating DESC, team_id) = 1

-- Teams ranked per season by winning percentage, NULL last, ties by id.
SELECT season,
       CAST(row_number() OVER (PARTITION BY season ORDER BY win_pct DESC NULLS LAST, team_id) AS BIGINT) AS position,
       team_id, team, team_name, gp, w, l, win_pct, off_rating, def_rating, net_rating
FROM ({team_season}) ts

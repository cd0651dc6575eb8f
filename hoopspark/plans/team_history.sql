-- Every team's seasons numbered oldest first.
SELECT team_id, season,
       CAST(row_number() OVER (PARTITION BY team_id ORDER BY season) AS BIGINT) AS season_number,
       gp, w, l, win_pct, off_rating, def_rating, net_rating, pace
FROM ({team_season}) ts

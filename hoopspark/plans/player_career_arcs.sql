-- Peak scoring season of every player, the season before it and the rise between them.
WITH ps AS ({player_season}), best AS (
  SELECT player_id, season, pts_pg FROM ps
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY pts_pg DESC NULLS LAST, season) = 1
)
SELECT best.player_id,
       (SELECT arg_max(n.player_name, n.season) FROM ps n WHERE n.player_id = best.player_id) AS player_name,
       best.season AS peak_season, best.pts_pg AS peak_pts_pg,
       max(earlier.season) AS previous_season, best.pts_pg - arg_max(earlier.pts_pg, earlier.season) AS change
FROM best LEFT JOIN ps earlier ON earlier.player_id = best.player_id AND earlier.season < best.season
GROUP BY best.player_id, best.season, best.pts_pg

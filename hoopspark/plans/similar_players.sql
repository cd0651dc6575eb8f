-- Five most similar other qualified players per season by cosine of z-profiles, all pairs.
WITH z AS ({profile_zscores}), ps AS ({player_season}), pairs AS (
  SELECT a.player_id AS target_id, a.season, b.player_id,
         CASE WHEN list_dot_product(a.z, a.z) = 0 OR list_dot_product(b.z, b.z) = 0 THEN 0.0
              ELSE list_dot_product(a.z, b.z) / (sqrt(list_dot_product(a.z, a.z)) * sqrt(list_dot_product(b.z, b.z))) END AS s
  FROM z a JOIN z b ON a.season = b.season AND a.player_id <> b.player_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY target_id, season
                               ORDER BY sign(s) * floor(abs(s) * 1e9 + 0.5) / 1e9 DESC, player_id) AS rank
  FROM pairs QUALIFY rank <= 5
)
SELECT r.target_id, r.season, CAST(r.rank AS BIGINT) AS rank, r.player_id, ps.player_name, ps.team,
       sign(r.s) * floor(abs(r.s) * 1000 + 0.5) / 1000 + 0.0 AS similarity,
       ps.pts_pg, ps.reb_pg, ps.ast_pg, ps.ts_pct, ps.usg_pct
FROM ranked r JOIN ps ON ps.player_id = r.player_id AND ps.season = r.season

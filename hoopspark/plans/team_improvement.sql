-- Change in net rating from one season to the next, ranked within the later season.
WITH ts AS ({team_season}), j AS (
  SELECT c.season, c.team_id, c.team, p.net_rating AS previous, c.net_rating AS current,
         c.net_rating - p.net_rating AS improvement
  FROM ts c JOIN ts p ON p.team_id = c.team_id
   AND printf('%04d-%02d', CAST(substr(p.season, 1, 4) AS INTEGER) + 1,
              (CAST(substr(p.season, 1, 4) AS INTEGER) + 2) % 100) = c.season
  WHERE c.net_rating IS NOT NULL AND p.net_rating IS NOT NULL
)
SELECT season, team_id, team, 'net_rating' AS metric, previous, current, improvement,
       CAST(row_number() OVER (PARTITION BY season ORDER BY improvement DESC, team_id) AS BIGINT) AS rank
FROM j

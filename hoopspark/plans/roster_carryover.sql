-- For every club and season: the part of its minutes that belongs to players whose next season is again with the club.
WITH newest AS (
  SELECT PLAYER_ID, SEASON, CAST(SEASON[1:4] AS INTEGER) AS year,
         arg_max(TEAM_ID, EXTRACTED_AT) AS club, coalesce(arg_max(struct_pack(minutes := MIN), EXTRACTED_AT).minutes, 0) AS minutes
  FROM player_season_base
  GROUP BY PLAYER_ID, SEASON
), stays AS (
  SELECT club, year, minutes,
         coalesce(lead(struct_pack(club, year)) OVER (PARTITION BY PLAYER_ID ORDER BY year) = struct_pack(club := club, year := year + 1), false) AS stayed
  FROM newest
)
SELECT club AS team_id, format('{:04d}-{:02d}', year + 1, (year + 2) % 100) AS season,
       CASE WHEN sum(minutes) <> 0 THEN coalesce(sum(minutes) FILTER (WHERE stayed), 0) / sum(minutes) END AS roster_carryover
FROM stays
GROUP BY club, year

-- Latest season's players grouped by the accent-free upper-case first letter, in folded order.
WITH ps AS ({player_season}), idx AS (
  SELECT player_id, player_name, team, strip_accents(lower(nfc_normalize(player_name))) AS f
  FROM ps WHERE season = (SELECT max(season) FROM ps)
)
SELECT upper(substr(ltrim(f), 1, 1)) AS letter,
       CAST(row_number() OVER (PARTITION BY upper(substr(ltrim(f), 1, 1)) ORDER BY f, player_name, player_id) AS BIGINT) AS position,
       player_id, player_name, team
FROM idx

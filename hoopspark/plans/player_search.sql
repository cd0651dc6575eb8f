-- Players whose accent-free, lower-case name contains 'ma', newest first, first ten.
WITH hits AS (
  SELECT player_id, player_name, max(season) OVER (PARTITION BY player_id) AS latest_season
  FROM ({player_season}) ps
  WHERE strip_accents(lower(nfc_normalize(player_name))) LIKE '%ma%'
), d AS (SELECT DISTINCT player_id, player_name, latest_season FROM hits)
SELECT CAST(row_number() OVER (ORDER BY latest_season DESC, player_name, player_id) AS BIGINT) AS rank,
       player_id, player_name, latest_season
FROM d
ORDER BY latest_season DESC, player_name, player_id
LIMIT 10

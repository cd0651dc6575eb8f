-- Labelled games split into the latest season (test) and all others (train).
WITH gf AS ({game_features_imputed}), l AS (SELECT * FROM gf WHERE home_win IS NOT NULL)
SELECT game_id, season, CASE WHEN season = (SELECT max(season) FROM l) THEN 'test' ELSE 'train' END AS split, home_win
FROM l

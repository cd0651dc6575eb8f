-- Failure count of each integrity check on the model dataset.
WITH gf AS ({game_features_imputed})
SELECT 'too_few_rows' AS "check", CAST(CASE WHEN count(*) < 500 THEN 1 ELSE 0 END AS BIGINT) AS failures FROM gf
UNION ALL SELECT 'null_feature', count(*) FROM gf WHERE home_form_win_pct IS NULL OR away_form_win_pct IS NULL
  OR home_form_margin IS NULL OR away_form_margin IS NULL OR home_season_win_pct IS NULL
  OR away_season_win_pct IS NULL OR home_rest_days IS NULL OR away_rest_days IS NULL
UNION ALL SELECT 'bad_label', count(*) FROM gf WHERE home_win IS NULL OR home_win NOT IN (0, 1)
UNION ALL SELECT 'duplicate_game', count(*) - count(DISTINCT game_id) FROM gf
UNION ALL SELECT 'carryover_range', count(*) FROM gf
  WHERE (home_roster_carryover IS NOT NULL AND (home_roster_carryover < 0 OR home_roster_carryover > 1))
     OR (away_roster_carryover IS NOT NULL AND (away_roster_carryover < 0 OR away_roster_carryover > 1))

-- Coin flip, training home rate and better-record pick on every test game.
WITH s AS ({holdout_split}), gf AS ({game_features_imputed}),
rate AS (SELECT avg(home_win)::DOUBLE AS r FROM s WHERE split = 'train'),
t AS (
  SELECT s.game_id, s.home_win AS label, gf.home_season_win_pct AS h, gf.away_season_win_pct AS a
  FROM s JOIN gf ON gf.game_id = s.game_id WHERE s.split = 'test'
)
SELECT 'constant' AS model, game_id, label, 0.5::DOUBLE AS p FROM t
UNION ALL SELECT 'train_home_rate', game_id, label, (SELECT r FROM rate) FROM t
UNION ALL SELECT 'better_record', game_id, label, CASE WHEN h > a THEN 0.64 ELSE 0.36 END::DOUBLE FROM t

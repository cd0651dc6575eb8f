-- Stratified unshuffled folds: class positions j of the sorted labels give fold j % 5, filled in date order.
WITH s AS ({holdout_split}), gf AS ({game_features_imputed}),
t AS (SELECT s.game_id, s.home_win, gf.game_date FROM s JOIN gf ON gf.game_id = s.game_id WHERE s.split = 'train'),
n AS (SELECT count(*) FILTER (WHERE home_win = 0) AS n0, count(*) AS n FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY home_win ORDER BY game_date, game_id) - 1 AS rk FROM t),
cls AS (
  SELECT 0 AS home_win, j FROM n, range(0, n.n0) r(j)
  UNION ALL SELECT 1 AS home_win, j FROM n, range(n.n0, n.n) r(j)
),
slots AS (SELECT home_win, j % 5 AS fold, row_number() OVER (PARTITION BY home_win ORDER BY j % 5, j) - 1 AS k FROM cls)
SELECT r.game_id, r.home_win, CAST(slots.fold AS BIGINT) AS fold
FROM r JOIN slots ON slots.home_win = r.home_win AND slots.k = r.rk

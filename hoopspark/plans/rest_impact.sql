-- Home win rate of labelled games by home minus away rest days.
SELECT home_rest_days - away_rest_days AS rest_diff, CAST(count(*) AS BIGINT) AS games, avg(home_win)::DOUBLE AS home_win_rate
FROM ({game_features}) gf WHERE home_win IS NOT NULL GROUP BY home_rest_days - away_rest_days

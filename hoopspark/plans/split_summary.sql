-- Games, home win rate and sorted seasons per split.
SELECT split, CAST(count(*) AS BIGINT) AS games, avg(home_win)::DOUBLE AS home_win_rate,
       list_sort(list_distinct(list(season))) AS seasons
FROM ({holdout_split}) s GROUP BY split

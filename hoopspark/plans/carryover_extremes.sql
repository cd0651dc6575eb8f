-- Three highest and three lowest team-season carryover values, ties by season and team.
WITH gf AS ({game_features_imputed}),
v AS (SELECT season, home_team_id, max(home_team) AS team, max(home_roster_carryover) AS x FROM gf
      WHERE home_roster_carryover IS NOT NULL GROUP BY season, home_team_id),
hi AS (SELECT 'most_stable' AS label, row_number() OVER (ORDER BY x DESC, season, home_team_id) AS rank, * FROM v),
lo AS (SELECT 'most_rebuilt' AS label, row_number() OVER (ORDER BY x ASC, season, home_team_id) AS rank, * FROM v)
SELECT label, CAST(rank AS BIGINT) AS rank, season, home_team_id AS team_id, team, x AS roster_carryover FROM hi WHERE rank <= 3
UNION ALL
SELECT label, CAST(rank AS BIGINT) AS rank, season, home_team_id AS team_id, team, x AS roster_carryover FROM lo WHERE rank <= 3

-- AUC per baseline model by counting every positive-negative pair, ties as one half.
WITH b AS ({baseline_scores}),
pairs AS (
  SELECT x.model, sum(CASE WHEN x.p > y.p THEN 1.0 WHEN x.p = y.p THEN 0.5 ELSE 0.0 END) AS w, count(*) AS n
  FROM b x JOIN b y ON x.model = y.model AND x.label = 1 AND y.label = 0 GROUP BY x.model
)
SELECT m.model, (pairs.w / nullif(pairs.n, 0))::DOUBLE AS auc
FROM (SELECT DISTINCT model FROM b) m LEFT JOIN pairs ON pairs.model = m.model

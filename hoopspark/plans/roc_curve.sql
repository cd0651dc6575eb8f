-- Rates of scores at or above every distinct threshold per baseline model.
WITH b AS ({baseline_scores}), t AS (SELECT DISTINCT model, p FROM b),
tot AS (SELECT model, count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn FROM b GROUP BY model)
SELECT t.model, t.p AS threshold,
       (count(*) FILTER (WHERE b.label = 0 AND b.p >= t.p))::DOUBLE / nullif(max(tot.nn), 0) AS fpr,
       (count(*) FILTER (WHERE b.label = 1 AND b.p >= t.p))::DOUBLE / nullif(max(tot.np), 0) AS tpr
FROM t JOIN b ON b.model = t.model JOIN tot ON tot.model = t.model
GROUP BY t.model, t.p

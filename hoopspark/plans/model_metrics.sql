-- Accuracy at 0.5 and clipped mean log loss per baseline model.
WITH b AS ({baseline_scores}), c AS (SELECT *, least(greatest(p, 1e-6), 1 - 1e-6) AS q FROM b)
SELECT model, CAST(count(*) AS BIGINT) AS n,
       avg(CASE WHEN (p >= 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
       avg(-ln(CASE WHEN label = 1 THEN q ELSE 1 - q END)) AS log_loss
FROM c GROUP BY model

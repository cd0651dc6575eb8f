-- Interpolated octile edges per model; a score goes to 1 + the number of inner edges below it.
WITH b AS ({baseline_scores}),
e AS (SELECT model, quantile_cont(p, [0.0, 0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875, 1.0]) AS edges FROM b GROUP BY model),
binned AS (
  SELECT b.model, 1 + len(list_filter(e.edges[2:8], lambda x: x < b.p)) AS bin, b.p, b.label
  FROM b JOIN e ON e.model = b.model
)
SELECT model, CAST(bin AS BIGINT) AS bin, CAST(count(*) AS BIGINT) AS n, avg(p) AS mean_p, avg(label)::DOUBLE AS observed
FROM binned GROUP BY model, bin

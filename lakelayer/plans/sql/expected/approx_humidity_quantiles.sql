-- Exact median and 90th percentile of humidity per calendar month and area:
-- the smallest value v with at least q times n values at most v.
WITH g AS (
  SELECT month, area, humidity FROM gold_prior WHERE humidity IS NOT NULL
), c AS (
  SELECT month, area, humidity,
         count(*) OVER (PARTITION BY month, area ORDER BY humidity RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY month, area) AS n
  FROM g
)
SELECT month, area,
       CAST(min(humidity) FILTER (WHERE le >= 0.5 * n) AS DOUBLE) AS p50_est,
       CAST(min(humidity) FILTER (WHERE le >= 0.9 * n) AS DOUBLE) AS p90_est
FROM c GROUP BY month, area

-- Exact distinct devices per year, month and area (the estimate must lie within 5%).
SELECT CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month, area,
       CAST(count(DISTINCT device) AS DOUBLE) AS devices_est
FROM gold_prior WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3

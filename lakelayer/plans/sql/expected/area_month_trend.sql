-- Monthly mean humidity per area and its change from the previous calendar month.
WITH m AS (
  SELECT area, CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
         avg(humidity) AS avg_humidity
  FROM gold_prior WHERE "timestamp" IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT a.area, a.year, a.month, a.avg_humidity, p.avg_humidity AS prev_avg_humidity,
       a.avg_humidity - p.avg_humidity AS change
FROM m a
LEFT JOIN m p
  ON a.area IS NOT DISTINCT FROM p.area AND a.year * 12 + a.month - 1 = p.year * 12 + p.month

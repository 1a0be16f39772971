-- Per device and event day: rows and mean humidity over that day and the six before.
WITH days AS (
  SELECT DISTINCT device, "timestamp" AS event_date FROM silver_prior
  WHERE device IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT d.device, d.event_date, count(*) AS n_rows_7d, avg(s.humidity) AS avg_humidity_7d
FROM days d
JOIN silver_prior s
  ON s.device = d.device AND s."timestamp" BETWEEN d.event_date - 6 AND d.event_date
GROUP BY d.device, d.event_date

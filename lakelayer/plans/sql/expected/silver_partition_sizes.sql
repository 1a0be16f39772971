-- Rows and devices per event date.
SELECT "timestamp" AS event_date, count(*) AS n_rows, count(DISTINCT device) AS n_devices
FROM silver_prior
GROUP BY "timestamp"

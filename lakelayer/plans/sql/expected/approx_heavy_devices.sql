-- Exact shares of devices sending at least 2% of all landing readings.
SELECT device, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM readings) AS share_est
FROM readings WHERE device IS NOT NULL
GROUP BY device
HAVING CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM readings) >= 0.02

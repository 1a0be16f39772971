-- One device's readings strictly between two event dates.
SELECT * FROM silver_prior
WHERE device = 'Hq7ZmX2vLk' AND "timestamp" > DATE '2025-03-31' AND "timestamp" < DATE '2025-04-05'

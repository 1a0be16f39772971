-- Per customer and month: distinct devices, rows and mean CO2.
SELECT customer, CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
       count(DISTINCT device) AS n_devices, count(*) AS n_rows, avg(CO2_level) AS avg_CO2_level
FROM gold_prior
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2, 3

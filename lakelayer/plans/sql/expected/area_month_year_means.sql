-- Month and area means with the year kept apart.
SELECT CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month, area,
       count(*) AS n_rows, avg(CO2_level) AS avg_CO2_level, avg(humidity) AS avg_humidity,
       avg(temperature) AS avg_temperature
FROM gold_prior
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2, 3

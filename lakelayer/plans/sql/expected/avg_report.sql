-- Means per calendar month and area over the whole gold table.
SELECT month, area, avg(CO2_level) AS avg_CO2_level, avg(humidity) AS avg_humidity, avg(temperature) AS avg_temperature
FROM gold_prior GROUP BY month, area

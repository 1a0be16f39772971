-- Per device and event day: rows, and mean, minimum and maximum of each measure.
SELECT device, "timestamp" AS event_date, count(*) AS n_rows,
       avg(CO2_level) AS avg_CO2_level, min(CO2_level) AS min_CO2_level, max(CO2_level) AS max_CO2_level,
       avg(humidity) AS avg_humidity, min(humidity) AS min_humidity, max(humidity) AS max_humidity,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM silver_prior
GROUP BY device, "timestamp"

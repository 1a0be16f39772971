-- Hourly means of the measures per device.
SELECT device, date_trunc('hour', detailed_timestamp) AS hour_start, count(*) AS n_rows,
       avg(CO2_level) AS avg_CO2_level, avg(humidity) AS avg_humidity, avg(temperature) AS avg_temperature
FROM silver_prior
WHERE detailed_timestamp IS NOT NULL
GROUP BY device, date_trunc('hour', detailed_timestamp)

-- Silver rows in the report's input shape.
SELECT "timestamp" AS event_date, device, humidity, CO2_level FROM silver_prior

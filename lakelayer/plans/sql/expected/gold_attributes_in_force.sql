-- Silver rows with the device attributes in force on their event date.
WITH states AS (
  SELECT code, landed, min(type) AS type, min(area) AS area, min(customer) AS customer
  FROM (SELECT DISTINCT code, type, area, customer, landed FROM device_feed WHERE code IS NOT NULL) d
  GROUP BY code, landed HAVING count(*) = 1
)
SELECT s.device, s.humidity, s.CO2_level, s.temperature, s."timestamp", CAST(month(s."timestamp") AS INTEGER) AS month,
       s.detailed_timestamp, m.type, m.area, m.customer, s.received, m.landed AS state_since
FROM silver_prior s ASOF LEFT JOIN states m ON s.device = m.code AND s."timestamp" >= m.landed

-- Master devices without a cleaned reading in the seven days before 2026-03-01.
WITH master AS (
  SELECT code, type, area, customer FROM (
    SELECT code, landed, min(type) AS type, min(area) AS area, min(customer) AS customer, count(*) AS n
    FROM (SELECT DISTINCT code, type, area, customer, landed FROM device_feed WHERE code IS NOT NULL) d
    GROUP BY code, landed
  ) v
  WHERE n = 1
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY landed DESC) = 1
),
last AS (SELECT device, max(detailed_timestamp) AS last_reading FROM silver_prior GROUP BY device)
SELECT m.code, m.area, m.customer, l.last_reading
FROM master m LEFT JOIN last l ON l.device = m.code
WHERE l.last_reading IS NULL OR l.last_reading < TIMESTAMP '2026-02-22 00:00:00'

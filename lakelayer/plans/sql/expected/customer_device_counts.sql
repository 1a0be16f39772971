-- Devices per customer and area in the current device master.
WITH master AS (
  SELECT code, type, area, customer FROM (
    SELECT code, landed, min(type) AS type, min(area) AS area, min(customer) AS customer, count(*) AS n
    FROM (SELECT DISTINCT code, type, area, customer, landed FROM device_feed WHERE code IS NOT NULL) d
    GROUP BY code, landed
  ) v
  WHERE n = 1
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY landed DESC) = 1
)
SELECT customer, area, count(*) AS n_devices FROM master GROUP BY customer, area

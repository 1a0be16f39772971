-- Gold rows whose stored attributes differ from the current device master.
WITH master AS (
  SELECT code, type, area, customer FROM (
    SELECT code, landed, min(type) AS type, min(area) AS area, min(customer) AS customer, count(*) AS n
    FROM (SELECT DISTINCT code, type, area, customer, landed FROM device_feed WHERE code IS NOT NULL) d
    GROUP BY code, landed
  ) v
  WHERE n = 1
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY landed DESC) = 1
)
SELECT g.device, g.detailed_timestamp, g.type, m.type AS master_type, g.area, m.area AS master_area,
       g.customer, m.customer AS master_customer, g.area IS DISTINCT FROM m.area AS area_moves
FROM gold_prior g JOIN master m ON g.device = m.code
WHERE g.type IS DISTINCT FROM m.type OR g.area IS DISTINCT FROM m.area OR g.customer IS DISTINCT FROM m.customer

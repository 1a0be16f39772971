-- Gold built from all landing data after damaged device codes were traced back to the one code they stand for.
WITH codes AS (
  SELECT lower_ascii, min(code) AS code, count(DISTINCT code) AS n
  FROM (SELECT code, translate(trim(code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_ascii
        FROM device_feed WHERE code IS NOT NULL) f
  GROUP BY lower_ascii
),
repaired AS (
  SELECT r.* REPLACE (CASE WHEN r.device IN (SELECT code FROM device_feed WHERE code IS NOT NULL) THEN r.device
                           WHEN c.n = 1 THEN c.code ELSE r.device END AS device)
  FROM readings r LEFT JOIN codes c
    ON c.lower_ascii = translate(trim(r.device, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
),
typed AS (
  SELECT CO2_level, device, humidity, temperature,
         CAST(ts AS DATE) AS "timestamp", ts AS detailed_timestamp, received
  FROM (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ))
           END AS ts
    FROM repaired
  ) r
),
kept AS (
  SELECT CO2_level, device, humidity, temperature, "timestamp", detailed_timestamp, received FROM (
    SELECT *, row_number() OVER (PARTITION BY device, detailed_timestamp
              ORDER BY humidity ASC NULLS FIRST, received ASC NULLS FIRST, CO2_level ASC NULLS FIRST, temperature ASC NULLS FIRST) AS rn
    FROM typed
  ) t
  WHERE rn = 1 AND received - "timestamp" < 2
),
master AS (
  SELECT code, type, area, customer FROM (
    SELECT code, landed, min(type) AS type, min(area) AS area, min(customer) AS customer, count(*) AS n
    FROM (SELECT DISTINCT code, type, area, customer, landed FROM device_feed WHERE code IS NOT NULL) d
    GROUP BY code, landed
  ) v
  WHERE n = 1
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY landed DESC) = 1
)
SELECT k.device, k.humidity, k.CO2_level, k.temperature, k."timestamp", CAST(month(k."timestamp") AS INTEGER) AS month,
       k.detailed_timestamp, m.type, m.area, m.customer, k.received
FROM kept k LEFT JOIN master m ON k.device = m.code

-- Before and after values of silver rows the batch upsert changes.
WITH typed AS (
  SELECT CO2_level, device, humidity, temperature,
         CAST(ts AS DATE) AS "timestamp", ts AS detailed_timestamp, received
  FROM (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ))
           END AS ts
    FROM readings
  ) r
),
batch AS (SELECT * FROM typed WHERE received BETWEEN DATE '2026-01-10' AND DATE '2026-01-20'),
kept AS (
  SELECT CO2_level, device, humidity, temperature, "timestamp", detailed_timestamp, received FROM (
    SELECT *, row_number() OVER (PARTITION BY device, detailed_timestamp
              ORDER BY humidity ASC NULLS FIRST, received ASC NULLS FIRST, CO2_level ASC NULLS FIRST, temperature ASC NULLS FIRST) AS rn
    FROM batch
  ) t
  WHERE rn = 1 AND received - "timestamp" < 2
)
SELECT k.device, k.detailed_timestamp,
       s.CO2_level AS old_CO2_level, k.CO2_level AS new_CO2_level,
       s.humidity AS old_humidity, k.humidity AS new_humidity,
       s.temperature AS old_temperature, k.temperature AS new_temperature,
       s.received AS old_received, k.received AS new_received
FROM kept k JOIN silver_prior s ON s.device = k.device AND s.detailed_timestamp = k.detailed_timestamp
WHERE s.CO2_level IS DISTINCT FROM k.CO2_level OR s.humidity IS DISTINCT FROM k.humidity
   OR s.temperature IS DISTINCT FROM k.temperature OR s.received IS DISTINCT FROM k.received

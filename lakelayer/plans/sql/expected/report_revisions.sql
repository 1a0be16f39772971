-- The month and area report over what had arrived by each month end.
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
days AS (
  SELECT CAST(last_day(d) AS DATE) AS report_day
  FROM generate_series(TIMESTAMP '2024-11-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH) g(d)
),
kept AS (
  SELECT * FROM (
    SELECT report_day, t.*, row_number() OVER (PARTITION BY report_day, device, detailed_timestamp
           ORDER BY humidity ASC NULLS FIRST, received ASC NULLS FIRST, CO2_level ASC NULLS FIRST, temperature ASC NULLS FIRST) AS rn
    FROM typed t JOIN days ON received <= report_day
  ) r
  WHERE rn = 1 AND received - "timestamp" < 2
),
master AS (
  SELECT report_day, code, area FROM (
    SELECT code, landed, min(area) AS area, count(*) AS n
    FROM (SELECT DISTINCT code, type, area, customer, landed FROM device_feed WHERE code IS NOT NULL) d
    GROUP BY code, landed
  ) v JOIN days ON landed <= report_day
  WHERE n = 1
  QUALIFY row_number() OVER (PARTITION BY report_day, code ORDER BY landed DESC) = 1
)
SELECT k.report_day, CAST(month(k."timestamp") AS INTEGER) AS month, m.area, count(*) AS n_readings,
       avg(CO2_level) AS avg_CO2_level, avg(humidity) AS avg_humidity, avg(temperature) AS avg_temperature
FROM kept k LEFT JOIN master m ON k.report_day = m.report_day AND k.device = m.code
GROUP BY ALL

-- Typed readings silver does not keep, with the reason.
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
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device, detailed_timestamp
            ORDER BY humidity ASC NULLS FIRST, received ASC NULLS FIRST, CO2_level ASC NULLS FIRST, temperature ASC NULLS FIRST) AS rn
  FROM typed
)
SELECT device, CO2_level, humidity, temperature, "timestamp", detailed_timestamp, received,
       CASE WHEN rn > 1 THEN 'duplicate' WHEN "timestamp" IS NULL THEN 'no_date' ELSE 'late' END AS reason
FROM ranked
WHERE rn > 1 OR "timestamp" IS NULL OR received - "timestamp" >= 2

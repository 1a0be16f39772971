-- Keys whose chosen copy is late or undated while another copy is on time.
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
            ORDER BY humidity ASC NULLS FIRST, received ASC NULLS FIRST, CO2_level ASC NULLS FIRST, temperature ASC NULLS FIRST) AS rn,
         coalesce(received - "timestamp" < 2, false) AS ontime
  FROM typed
)
SELECT device, detailed_timestamp, count(*) AS n_rows, count(*) FILTER (WHERE ontime) AS n_on_time
FROM ranked
GROUP BY device, detailed_timestamp
HAVING bool_or(rn = 1 AND NOT ontime) AND count(*) FILTER (WHERE ontime) > 0

-- Keys occurring in two or more typed readings, with distinct row versions.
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
)
SELECT device, detailed_timestamp, sum(n) AS n_rows, count(*) AS n_versions
FROM (SELECT CO2_level, device, humidity, temperature, "timestamp", detailed_timestamp, received, count(*) AS n
      FROM typed GROUP BY ALL) v
GROUP BY device, detailed_timestamp
HAVING sum(n) >= 2

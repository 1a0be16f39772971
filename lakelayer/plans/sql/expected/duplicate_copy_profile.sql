-- Per arrival day: rows, distinct rows and conflicting (device, time text) keys.
WITH v AS (
  SELECT received, device, "timestamp", count(*) AS n_versions, sum(n) AS n_rows
  FROM (SELECT device, "timestamp", CO2_level, humidity, temperature, received, count(*) AS n FROM readings GROUP BY ALL) r
  GROUP BY received, device, "timestamp"
)
SELECT received, sum(n_rows) AS n_rows, sum(n_versions) AS n_distinct,
       count(*) FILTER (WHERE n_versions > 1) AS n_conflict_keys
FROM v GROUP BY received

-- Per arrival day: rows, missing and unreadable event times.
WITH p AS (
  SELECT received, "timestamp" AS raw,
         CASE WHEN regexp_full_match("timestamp", '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ)
         END AS ts
  FROM readings
)
SELECT received, count(*) AS n_rows, count(*) FILTER (WHERE raw IS NULL) AS n_null,
       count(*) FILTER (WHERE raw IS NOT NULL AND ts IS NULL) AS n_unparsable
FROM p GROUP BY received

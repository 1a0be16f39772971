-- Readings with an explicit UTC offset: UTC instant, UTC date and the date as written.
WITH p AS (
  SELECT *,
         CASE WHEN regexp_full_match("timestamp", '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?([+-]\d{2}:\d{2})')
              THEN timezone('UTC', try_cast("timestamp" AS TIMESTAMPTZ)) END AS ts
  FROM readings
)
SELECT device, "timestamp", ts AS detailed_timestamp, CAST(ts AS DATE) AS event_date,
       CAST(substring("timestamp", 1, 10) AS DATE) AS local_date, received
FROM p WHERE ts IS NOT NULL

-- Each reading's time text and UTC event date.
SELECT device, "timestamp", CAST(ts AS DATE) AS event_date FROM (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                 THEN timezone('UTC', try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ)) END AS ts
  FROM readings) r

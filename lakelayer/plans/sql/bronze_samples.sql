-- Type landing readings into bronze rows (Spark SQL).
-- detailed_timestamp: the instant written in the raw text (date, 'T' or one
-- space, hh:mm:ss, optional 1-6 digit fraction, optional Z or +hh:mm/-hh:mm;
-- no zone means UTC); NULL for any other text.  timestamp: its UTC date.
-- {batch} names the extracted readings; literal braces are doubled.
WITH parts AS (
  SELECT *,
         regexp_extract(timestamp, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})[T ](\\d{{2}}:\\d{{2}}:\\d{{2}})(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})?$', 0) AS whole,
         regexp_extract(timestamp, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})[T ](\\d{{2}}:\\d{{2}}:\\d{{2}})(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})?$', 3) AS frac,
         regexp_extract(timestamp, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})[T ](\\d{{2}}:\\d{{2}}:\\d{{2}})(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})?$', 4) AS zone
  FROM {batch}
), parsed AS (
  SELECT *,
         CASE WHEN whole <> '' THEN try_to_timestamp(
           concat(substring(whole, 1, 10), ' ', substring(whole, 12, 8), '.',
                  rpad(substring(frac, 2), 6, '0'),
                  CASE WHEN zone IN ('', 'Z') THEN '+00:00' ELSE zone END),
           'yyyy-MM-dd HH:mm:ss.SSSSSSXXX') END AS instant
  FROM parts
)
SELECT CAST(CO2_level AS BIGINT) AS CO2_level,
       device,
       CAST(humidity AS BIGINT) AS humidity,
       CAST(temperature AS BIGINT) AS temperature,
       date_from_unix_date(CAST((unix_micros(instant) - pmod(unix_micros(instant), 86400000000)) DIV 86400000000 AS INT)) AS timestamp,
       instant AS detailed_timestamp,
       CAST(received AS DATE) AS received
FROM parsed

-- Keys in silver without a match in gold, and the reverse, with row counts.
WITH s AS (SELECT device, detailed_timestamp, count(*) AS n_rows FROM silver_prior GROUP BY 1, 2),
     g AS (SELECT device, detailed_timestamp, count(*) AS n_rows FROM gold_prior GROUP BY 1, 2)
SELECT 'silver_only' AS side, s.* FROM s
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.device = s.device AND g.detailed_timestamp = s.detailed_timestamp)
UNION ALL
SELECT 'gold_only' AS side, g.* FROM g
WHERE NOT EXISTS (SELECT 1 FROM s WHERE g.device = s.device AND g.detailed_timestamp = s.detailed_timestamp)

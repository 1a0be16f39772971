-- Per code: landed days, distinct attribute versions, first and last landed day.
SELECT code, count(DISTINCT landed) AS n_days,
       (SELECT count(*) FROM (SELECT DISTINCT type, area, customer FROM device_feed f2 WHERE f2.code = f.code) v) AS n_versions,
       min(landed) AS first_landed, max(landed) AS last_landed
FROM device_feed f
WHERE code IS NOT NULL
GROUP BY code

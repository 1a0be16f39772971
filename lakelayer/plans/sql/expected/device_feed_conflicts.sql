-- (code, landed) pairs with two or more distinct device rows.
SELECT code, landed, count(*) AS n_versions
FROM (SELECT DISTINCT code, type, area, customer, landed FROM device_feed WHERE code IS NOT NULL) d
GROUP BY code, landed
HAVING count(*) > 1

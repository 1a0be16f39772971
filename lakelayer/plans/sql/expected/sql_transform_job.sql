-- Readings per arrival day with device coverage.
SELECT r.received, count(*) AS n_rows, count(d.code) AS n_known_device, count(DISTINCT r.device) AS n_devices
FROM readings r LEFT JOIN (SELECT DISTINCT code FROM device_feed WHERE code IS NOT NULL) d ON r.device = d.code
GROUP BY r.received

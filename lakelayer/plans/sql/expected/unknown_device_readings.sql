-- Landing readings from codes no device file describes.
SELECT device, count(*) AS n_rows, min(received) AS first_received, max(received) AS last_received
FROM readings r
WHERE device IS NOT NULL AND NOT EXISTS (SELECT 1 FROM device_feed d WHERE d.code = r.device)
GROUP BY device

-- The ten devices with the most landing readings.
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, device COLLATE "C") AS INTEGER) AS rank, device, n_rows
FROM (SELECT device, count(*) AS n_rows FROM readings WHERE device IS NOT NULL GROUP BY device) c
ORDER BY n_rows DESC, device COLLATE "C"
LIMIT 10

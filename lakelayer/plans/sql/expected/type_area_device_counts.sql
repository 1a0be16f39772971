-- Devices and rows per sensor type and area.
SELECT type, area, count(DISTINCT device) AS n_devices, count(*) AS n_rows
FROM gold_prior
GROUP BY type, area

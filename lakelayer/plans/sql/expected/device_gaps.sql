-- Gaps of more than six hours between consecutive distinct instants of a device.
WITH inst AS (
  SELECT DISTINCT device, detailed_timestamp AS ts FROM silver_prior
  WHERE device IS NOT NULL AND detailed_timestamp IS NOT NULL
), pairs AS (
  SELECT device, lag(ts) OVER (PARTITION BY device ORDER BY ts) AS gap_start, ts AS gap_end FROM inst
)
SELECT device, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM pairs
WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 > 6

-- Unbroken runs of a device's readings above 1,000 ppm CO2.
WITH r AS (
  SELECT device, detailed_timestamp AS instant, max(CO2_level) AS co2 FROM silver_prior
  WHERE device IS NOT NULL AND detailed_timestamp IS NOT NULL AND CO2_level IS NOT NULL
  GROUP BY device, detailed_timestamp
),
g AS (
  SELECT *, count(*) FILTER (co2 <= 1000) OVER (PARTITION BY device ORDER BY instant) AS n_low,
         max(instant) OVER (PARTITION BY device) AS last
  FROM r
)
SELECT device, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS n_readings, max(co2) AS max_CO2_level,
       max(instant) = max(last) AS ongoing
FROM g WHERE co2 > 1000 GROUP BY device, n_low

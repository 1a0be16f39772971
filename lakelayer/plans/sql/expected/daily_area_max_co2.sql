-- Highest CO2 per event day and area, with the smallest device code reaching it.
WITH g AS (
  SELECT "timestamp" AS event_date, area, max(CO2_level) AS max_CO2_level
  FROM gold_prior WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
)
SELECT g.event_date, g.area, g.max_CO2_level,
       (SELECT min(device COLLATE "C") FROM gold_prior x
        WHERE x."timestamp" = g.event_date AND x.area IS NOT DISTINCT FROM g.area
          AND x.device IS NOT NULL AND x.CO2_level = g.max_CO2_level) AS top_device
FROM g

-- Monthly humidity of each device beside the means of its area's other devices on the same days.
WITH days AS (
  SELECT area, "timestamp", device, avg(humidity) AS own FROM gold_prior
  WHERE area IS NOT NULL AND "timestamp" IS NOT NULL AND device IS NOT NULL AND humidity IS NOT NULL
  GROUP BY ALL
), peers AS (
  SELECT a.device, a."timestamp", a.area, a.own, avg(b.own) AS peer
  FROM days a JOIN days b ON a.area = b.area AND a."timestamp" = b."timestamp" AND a.device <> b.device
  GROUP BY ALL
)
SELECT device, CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
       count(*) AS n_days, avg(own) AS avg_humidity, avg(peer) AS peer_avg_humidity
FROM peers GROUP BY ALL

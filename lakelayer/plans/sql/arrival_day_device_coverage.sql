-- Readings per arrival day, how many come from a code some device file
-- describes, and how many distinct codes sent them.
-- {batch}: landing readings; {devices}: landed device rows.
SELECT r.received,
       count(*) AS n_rows,
       count(d.code) AS n_known_device,
       count(DISTINCT r.device) AS n_devices
FROM {batch} r
LEFT JOIN (SELECT DISTINCT code FROM {devices} WHERE code IS NOT NULL) d
  ON r.device = d.code
GROUP BY r.received

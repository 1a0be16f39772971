-- Gold rows: each silver reading with its calendar month and the device
-- attributes from the device master, NULL for an unknown device.
-- {batch}: silver rows; {devices}: the device master.
SELECT r.device,
       r.humidity,
       r.CO2_level,
       r.temperature,
       r.timestamp,
       CAST(month(r.timestamp) AS INT) AS month,
       r.detailed_timestamp,
       d.type,
       d.area,
       d.customer,
       r.received
FROM {batch} r
LEFT JOIN {devices} d ON r.device = d.code

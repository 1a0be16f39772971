-- Landed device rows as stored.
SELECT * FROM device_feed

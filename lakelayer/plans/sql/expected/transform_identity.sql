-- Landed device rows loaded unchanged.
SELECT * FROM device_feed

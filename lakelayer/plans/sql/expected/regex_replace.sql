-- Each reading's time text with T made a space and Z removed.
SELECT device, "timestamp", replace(replace("timestamp", 'T', ' '), 'Z', '') AS cleaned FROM readings

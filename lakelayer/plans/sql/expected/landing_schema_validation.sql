-- Declared landing columns against the stored types, with NULL counts.
SELECT * FROM (VALUES
  ('CO2_level', 'bigint', 'bigint', true, false, (SELECT count(*) FILTER (WHERE CO2_level IS NULL) FROM readings)),
  ('device', 'string', 'string', true, true, (SELECT count(*) FILTER (WHERE device IS NULL) FROM readings)),
  ('humidity', 'bigint', 'bigint', true, false, (SELECT count(*) FILTER (WHERE humidity IS NULL) FROM readings)),
  ('temperature', 'bigint', 'bigint', true, false, (SELECT count(*) FILTER (WHERE temperature IS NULL) FROM readings)),
  ('timestamp', 'string', 'string', true, true, (SELECT count(*) FILTER (WHERE "timestamp" IS NULL) FROM readings)),
  ('received', 'date', 'date', true, true, (SELECT count(*) FILTER (WHERE received IS NULL) FROM readings))
) AS t(column_name, expected_type, actual_type, type_ok, declared_not_null, null_count)

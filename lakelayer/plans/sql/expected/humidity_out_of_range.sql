-- Cleaned readings with humidity outside 0..100.
SELECT * FROM silver_prior WHERE humidity < 0 OR humidity > 100

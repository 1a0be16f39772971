-- Arrival days present in silver.
SELECT DISTINCT received FROM silver_prior

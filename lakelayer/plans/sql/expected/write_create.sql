-- A new silver table holds exactly the stored silver rows.
SELECT * FROM silver_prior

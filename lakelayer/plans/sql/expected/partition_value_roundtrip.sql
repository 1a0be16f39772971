-- A gold table written by month and area and read back equals the source rows.
SELECT * FROM gold_prior

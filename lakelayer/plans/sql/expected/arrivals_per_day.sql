-- Landing readings per arrival day.
SELECT received, count(*) AS n_rows FROM readings GROUP BY received

-- Whether any silver row arrived two or more days after its event date.
SELECT coalesce(bool_or(received - "timestamp" >= 2), false) AS has_late FROM silver_prior

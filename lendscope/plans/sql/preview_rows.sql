-- The five home-loan rows with the smallest key.
SELECT * FROM home_loans ORDER BY SK_ID_CURR LIMIT 5

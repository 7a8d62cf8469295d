-- The five test error rows with the smallest key.
SELECT * FROM {{error_table}} e ORDER BY unnamed_0_2 LIMIT 5

WITH $mart_after_replacement
SELECT * FROM mart

WITH $mart_after_replacement
SELECT * EXCLUDE (processed_for_date, processed_at) FROM mart

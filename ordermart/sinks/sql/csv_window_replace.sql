WITH $mart_after_replacement, $mart_as_text
SELECT row_number() OVER (ORDER BY business_date, status) AS position,
    * REPLACE (coalesce(max_ingested_at, '') AS max_ingested_at)
FROM mart_text

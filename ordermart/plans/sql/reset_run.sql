WITH $deliveries,
log AS (SELECT * FROM first_deliveries),
$typed_log, $run_events, $summary, $mart_after_run
SELECT row_number() OVER (ORDER BY business_date, status) AS position, * EXCLUDE (processed_for_date, processed_at)
FROM mart
ORDER BY position

WITH $events, $run_events, $summary, $mart_after_run
SELECT row_number() OVER (ORDER BY business_date, status) AS position, * FROM mart ORDER BY position

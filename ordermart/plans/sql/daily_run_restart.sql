WITH $events_after_append, $run_events, $summary, $mart_after_run
SELECT unnest(['table', 'csv', 'parquet']) AS destination, * EXCLUDE (processed_at) FROM mart

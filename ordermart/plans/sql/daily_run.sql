WITH $events_after_append, $run_events, $summary, $mart_after_run
SELECT * FROM mart

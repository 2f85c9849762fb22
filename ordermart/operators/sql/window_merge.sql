WITH $events, $run_events, $summary, $mart_after_run
SELECT * FROM mart

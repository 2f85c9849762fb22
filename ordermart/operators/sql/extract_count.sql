WITH $events, $run_events
SELECT count(*) AS extracted_events FROM selected

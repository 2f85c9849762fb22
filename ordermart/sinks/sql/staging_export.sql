WITH $events, $run_events
SELECT row_number() OVER (ORDER BY business_date, order_id, ingested_at, event_id) AS position, unnest(original)
FROM selected

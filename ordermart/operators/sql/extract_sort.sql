WITH $events, $run_events
SELECT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file
FROM selected
ORDER BY business_date, order_id, ingested_at, event_id

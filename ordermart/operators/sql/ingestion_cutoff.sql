WITH $events
SELECT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file
FROM typed
WHERE ingested_at < TIMESTAMP '2026-03-17 00:00:00'

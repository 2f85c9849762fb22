WITH $events
SELECT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file
FROM typed
WHERE business_date BETWEEN DATE '2026-03-14' AND DATE '2026-03-16'

WITH $events,
selected AS (SELECT * FROM typed WHERE business_date IS NOT NULL),
$kept
SELECT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file FROM kept

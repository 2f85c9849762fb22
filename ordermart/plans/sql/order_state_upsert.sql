WITH $events_after_append,
flagged AS (SELECT *, event_id IN (SELECT event_id FROM orders_raw) AS is_stored FROM events),
selected AS (SELECT *, bool_or(is_stored) OVER (PARTITION BY order_id, business_date) AS was_stored FROM flagged),
$kept
SELECT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file,
    CASE WHEN is_stored THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS action
FROM kept

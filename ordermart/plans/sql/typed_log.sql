WITH $events
SELECT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file,
    business_date IS NULL OR ingested_at IS NULL AS quarantined
FROM typed

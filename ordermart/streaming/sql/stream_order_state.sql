WITH $events,
selected AS (
    SELECT *, count(*) OVER order_day AS events, min(ingested_at) OVER order_day AS first_ingested_at
    FROM events
    WINDOW order_day AS (PARTITION BY order_id, business_date)
),
$kept
SELECT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file, events,
    first_ingested_at
FROM kept

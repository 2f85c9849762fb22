WITH $events,
flagged AS (
    SELECT *, max(ingested_at) OVER (PARTITION BY order_id, business_date) >= TIMESTAMP '2026-03-17 00:00:00'
        AS superseded_later
    FROM events
),
selected AS (SELECT * FROM flagged WHERE ingested_at < TIMESTAMP '2026-03-17 00:00:00'),
$kept
SELECT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file, superseded_later
FROM kept

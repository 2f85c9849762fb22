WITH $events
SELECT unnest(original), absorbed
FROM (
    SELECT original, count(*) OVER same_date - 1 AS absorbed
    FROM events
    WINDOW same_date AS (PARTITION BY order_id, business_date, lag_days)
    QUALIFY row_number() OVER (same_date ORDER BY ingested_at DESC, event_id DESC) = 1
    UNION ALL
    SELECT original, 0 FROM typed WHERE lag_days IS NULL
)

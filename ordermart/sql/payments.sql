-- From events: each order-day's earliest pending arrival, and its first payment from then on.
payments AS (
    SELECT order_id, business_date, pending_at, min(ingested_at) FILTER (status = 'paid' AND ingested_at >= pending_at)
        AS paid_at
    FROM events
    JOIN (SELECT order_id, business_date, min(ingested_at) AS pending_at FROM events
        WHERE status = 'pending' GROUP BY ALL)
        USING (order_id, business_date)
    GROUP BY order_id, business_date, pending_at
)

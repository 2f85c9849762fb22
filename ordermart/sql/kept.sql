-- From selected: the latest event of each order-day.
kept AS (
    SELECT * FROM selected
    QUALIFY row_number() OVER (PARTITION BY order_id, business_date ORDER BY ingested_at DESC NULLS LAST,
        event_id DESC) = 1
)

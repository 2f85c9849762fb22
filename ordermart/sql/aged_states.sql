-- From events: each order-day's latest event as known 0, 1 and 2 days after its business day.
aged_states AS (
    SELECT * FROM events JOIN (VALUES (0), (1), (2)) ages(age) ON lag_days <= age
    QUALIFY row_number() OVER (PARTITION BY age, order_id, business_date ORDER BY ingested_at DESC, event_id DESC) = 1
)

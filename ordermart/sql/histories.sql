-- The readable events, each with its number and its predecessor within its order-day.
$events,
histories AS (
    SELECT *, row_number() OVER history AS event_no, lag(event_id) OVER history AS previous_event_id,
        lead(event_id) OVER history IS NULL AS is_latest,
        status IS DISTINCT FROM lag(status) OVER history AS new_status,
        (customer_id, status, exact_amount) IS DISTINCT FROM lag((customer_id, status, exact_amount)) OVER history
            AS new_payload
    FROM events
    WINDOW history AS (PARTITION BY order_id, business_date ORDER BY ingested_at, event_id)
)

WITH log AS (SELECT * FROM order_deliveries),
$typed_log,
kept AS (
    SELECT * FROM typed
    WHERE business_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, business_date
        ORDER BY ingested_at DESC NULLS LAST, event_id DESC NULLS LAST, original.delivery_seq)
),
summary AS (SELECT business_date, status, count(*) AS orders, count(amount) AS amounts FROM kept GROUP BY ALL)
SELECT business_date, count(*) AS summary_rows, coalesce(max(orders) FILTER (status IS NULL), 0) AS null_status_orders,
    count(*) FILTER (amounts = 0) AS null_total_rows, null_status_orders = 0 AND null_total_rows = 0 AS publishable
FROM summary
GROUP BY business_date

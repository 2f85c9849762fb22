WITH $histories,
marked AS (
    SELECT *, coalesce(ingested_at > lag(ingested_at) OVER alike + INTERVAL 120 SECONDS, true) AS opens
    FROM histories
    WHERE event_no = 1
    WINDOW alike AS (PARTITION BY customer_id, business_date, exact_amount ORDER BY ingested_at, order_id)
),
grouped AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY customer_id, business_date, exact_amount ORDER BY ingested_at, order_id) AS group_no
    FROM marked
)
SELECT order_id, business_date, customer_id, amount, ingested_at,
    min(order_id) FILTER (opens) OVER members AS first_order_id, count(*) OVER members AS group_size
FROM grouped
WINDOW members AS (PARTITION BY customer_id, business_date, exact_amount, group_no)
QUALIFY group_size > 1

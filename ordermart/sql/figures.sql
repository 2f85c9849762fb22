-- From kept: the figures of each business day and status.
summary AS (
    SELECT business_date, status, count(DISTINCT order_id) AS orders_count,
        count(DISTINCT customer_id) AS customers_count, CAST(round(sum(exact_amount), 2) AS DOUBLE) AS total_amount,
        max(ingested_at) AS max_ingested_at
    FROM kept
    GROUP BY business_date, status
)

WITH $current_orders,
revenue AS (
    SELECT business_date, customer_id, count(*) AS orders_count, round(sum(exact_amount), 2) AS total
    FROM kept
    WHERE status = 'paid'
    GROUP BY ALL
)
SELECT business_date, CAST(row_number() OVER (PARTITION BY business_date ORDER BY total DESC,
    customer_id) AS INT) AS place,
    customer_id, orders_count, CAST(total AS DOUBLE) AS total_amount
FROM revenue
QUALIFY place <= 10

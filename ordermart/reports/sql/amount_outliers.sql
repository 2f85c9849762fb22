WITH $current_orders,
customers AS (
    SELECT customer_id, count(*) AS customer_orders, list_sort(list(amount))[(count(*) + 1) // 2] AS customer_median
    FROM kept
    GROUP BY customer_id
)
SELECT order_id, business_date, customer_id, amount, customer_orders, customer_median,
    CASE WHEN exact_amount < 0 THEN 'negative'
        WHEN customer_orders >= 5 AND customer_median > 0
            AND exact_amount > 10 * CAST(customer_median AS DECIMAL(28, 6))
        THEN 'too_large' END AS reason
FROM kept JOIN customers USING (customer_id)
WHERE reason IS NOT NULL

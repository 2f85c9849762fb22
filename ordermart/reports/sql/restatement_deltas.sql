WITH $events, $aged_states,
figures AS (
    SELECT business_date, status, age, count(*) AS orders, count(DISTINCT customer_id) AS customers,
        round(sum(exact_amount), 2) AS amount
    FROM aged_states
    GROUP BY ALL
)
SELECT business_date, business_date + age AS process_date, status,
    CASE WHEN earlier.orders IS NULL THEN 'added' WHEN later.orders IS NULL THEN 'removed' ELSE 'changed' END AS change,
    coalesce(later.orders, 0) - coalesce(earlier.orders, 0) AS orders_delta,
    coalesce(later.customers, 0) - coalesce(earlier.customers, 0) AS customers_delta,
    CAST(coalesce(later.amount, 0) - coalesce(earlier.amount, 0) AS DOUBLE) AS amount_delta
FROM (SELECT * FROM figures WHERE age > 0) later
FULL JOIN (SELECT * REPLACE (age + 1 AS age) FROM figures WHERE age < 2) earlier USING (business_date, status, age)
WHERE orders_delta <> 0 OR customers_delta <> 0 OR amount_delta <> 0

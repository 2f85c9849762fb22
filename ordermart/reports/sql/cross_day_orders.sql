WITH $current_orders
SELECT order_id, count(*) AS days, min(business_date) AS first_date, max(business_date) AS last_date,
    arg_max(business_date, (ingested_at, event_id)) AS current_business_date,
    CAST(round(sum(exact_amount), 2) AS DOUBLE) AS counted_amount,
    CAST(round(sum(exact_amount) - arg_max(exact_amount, (ingested_at, event_id)), 2) AS DOUBLE) AS excess_amount
FROM kept
GROUP BY order_id
HAVING count(*) > 1

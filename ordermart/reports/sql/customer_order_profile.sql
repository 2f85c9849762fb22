WITH $current_orders
SELECT customer_id, count(*) AS orders_count, count(*) FILTER (status = 'paid') AS paid_orders,
    CAST(round(coalesce(sum(exact_amount) FILTER (status = 'paid'), 0), 2) AS DOUBLE) AS paid_amount,
    min(business_date) AS first_date, max(business_date) AS last_date,
    arg_max(order_id, (business_date, ingested_at, event_id)) AS last_order_id,
    arg_max(status, (business_date, ingested_at, event_id)) AS last_status
FROM kept
GROUP BY customer_id

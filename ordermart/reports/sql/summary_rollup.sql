WITH $current_orders,
periods AS (
    SELECT *, CAST(date_trunc(period, business_date) AS DATE) AS period_start
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM kept)
)
SELECT period, period_start, grouping(periods.status) = 1 AS all_statuses, coalesce(periods.status, '*') AS status,
    count(*) AS order_days, count(DISTINCT order_id) AS orders_count, count(DISTINCT customer_id) AS customers_count,
    CAST(round(sum(exact_amount), 2) AS DOUBLE) AS total_amount
FROM periods
GROUP BY period, period_start, ROLLUP (periods.status)

WITH $events,
counted AS (
    SELECT business_date, lag_days, count(*) AS events,
        count(DISTINCT order_id) FILTER (lag_days = first_lag) AS new_orders
    FROM (SELECT *, min(lag_days) OVER (PARTITION BY order_id, business_date) AS first_lag FROM events)
    GROUP BY business_date, lag_days
)
SELECT *, sum(new_orders) OVER (PARTITION BY business_date ORDER BY lag_days)
    / sum(new_orders) OVER (PARTITION BY business_date) AS known_share
FROM counted

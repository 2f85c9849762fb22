WITH $current_orders,
spans AS (
    SELECT days.business_date, days.business_date - paid.business_date AS days_back, customer_id, exact_amount
    FROM (SELECT DISTINCT business_date FROM kept) days
    LEFT JOIN (SELECT * FROM kept WHERE status = 'paid') paid
        ON paid.business_date BETWEEN days.business_date - 27 AND days.business_date
)
SELECT business_date, count(DISTINCT customer_id) FILTER (days_back < 1) AS customers_1d,
    count(DISTINCT customer_id) FILTER (days_back < 7) AS customers_7d, count(DISTINCT customer_id) AS customers_28d,
    CAST(round(coalesce(sum(exact_amount) FILTER (days_back < 7), 0), 2) AS DOUBLE) AS amount_7d
FROM spans
GROUP BY business_date

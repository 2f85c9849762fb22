WITH $current_orders, $aged_states,
views AS (
    SELECT business_date, status, exact_amount, true AS frozen FROM aged_states WHERE age = 2
    UNION ALL
    SELECT business_date, status, exact_amount, false FROM kept
)
SELECT business_date, status, count(*) FILTER (frozen) AS frozen_orders, count(*) FILTER (NOT frozen) AS full_orders,
    CAST(round(coalesce(sum(exact_amount) FILTER (frozen), 0), 2) AS DOUBLE) AS frozen_amount,
    CAST(round(coalesce(sum(exact_amount) FILTER (NOT frozen), 0), 2) AS DOUBLE) AS full_amount,
    frozen_orders <> full_orders OR frozen_amount <> full_amount AS drifted
FROM views
GROUP BY business_date, status

WITH $current_orders,
statuses AS (
    SELECT status, translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
        count(*) AS orders_count, CAST(round(sum(exact_amount), 2) AS DOUBLE) AS total_amount
    FROM kept
    GROUP BY status
)
SELECT status, folded, first_value(status) OVER (PARTITION BY folded ORDER BY orders_count DESC,
    status) AS usual_status,
    count(*) OVER (PARTITION BY folded) AS spellings, orders_count, total_amount
FROM statuses

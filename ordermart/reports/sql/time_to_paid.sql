WITH $events, $payments,
days AS (
    SELECT business_date, count(*) AS pending_orders, count(paid_at) AS paid_orders,
        list_sort(list((epoch_us(paid_at) - epoch_us(pending_at)) / 1e6) FILTER (paid_at IS NOT NULL)) AS waits
    FROM payments
    GROUP BY business_date
)
SELECT business_date, pending_orders, paid_orders, waits[(paid_orders + 1) // 2] AS p50_seconds,
    waits[(9 * paid_orders + 9) // 10] AS p90_seconds
FROM days

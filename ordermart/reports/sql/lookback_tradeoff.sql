WITH $events,
order_days AS (
    SELECT days, count(*) FILTER (lag_days > days) AS missed, min(lag_days) > days AS missing,
        arg_max((customer_id, status, exact_amount), (ingested_at, event_id)) FILTER (lag_days <= days)
            <> arg_max((customer_id, status, exact_amount), (ingested_at, event_id)) AS stale,
        sum(days + 1 - greatest(lag_days, 0)) FILTER (lag_days <= days) AS extracted
    FROM (SELECT *, unnest(range(15)) AS days FROM events)
    GROUP BY days, order_id, business_date
)
SELECT CAST(days AS INT) AS lookback_days, CAST(coalesce(sum(missed), 0) AS BIGINT) AS missed_events,
    count(*) FILTER (missing) AS missing_orders, count(*) FILTER (stale AND NOT missing) AS stale_orders,
    CAST(coalesce(sum(extracted), 0) AS BIGINT) AS rows_extracted
FROM range(15) lookbacks(days) LEFT JOIN order_days USING (days)
GROUP BY days

WITH $histories,
stays AS (
    SELECT order_id, business_date, status AS from_status, lead(status) OVER history AS to_status,
        (epoch_us(lead(ingested_at) OVER history) - epoch_us(ingested_at)) / 1e6 AS seconds
    FROM histories
    WHERE new_status
    WINDOW history AS (PARTITION BY order_id, business_date ORDER BY event_no)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT (order_id, business_date)) AS orders,
    avg(seconds) AS mean_seconds, count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM stays
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status

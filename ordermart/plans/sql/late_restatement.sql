WITH $events,
runs AS (SELECT DATE '2026-03-14' + CAST(unnest(range(4)) AS INT) AS after_run),
kept AS (
    SELECT *, least(business_date + 2, after_run) AS processed_for_date
    FROM events JOIN runs ON business_date BETWEEN DATE '2026-03-12' AND after_run
    WHERE CAST(ingested_at AS DATE) <= processed_for_date
    QUALIFY row_number() OVER (PARTITION BY after_run, order_id, business_date ORDER BY ingested_at DESC,
        event_id DESC) = 1
)
SELECT after_run, business_date, status, count(*) AS orders_count, count(DISTINCT customer_id) AS customers_count,
    CAST(round(sum(exact_amount), 2) AS DOUBLE) AS total_amount, max(ingested_at) AS max_ingested_at, processed_for_date
FROM kept
GROUP BY ALL

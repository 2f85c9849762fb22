WITH $histories,
marked AS (
    SELECT *, ingested_at > lag(ingested_at) OVER (PARTITION BY order_id, business_date ORDER BY event_no)
        + INTERVAL 10 MINUTES AS opens
    FROM histories
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY order_id, business_date ORDER BY event_no) AS burst FROM marked
)
SELECT order_id, business_date, min(ingested_at) AS burst_start, max(ingested_at) AS burst_end, count(*) AS events
FROM numbered
GROUP BY order_id, business_date, burst
HAVING count(*) >= 3

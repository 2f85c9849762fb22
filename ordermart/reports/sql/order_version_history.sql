WITH $histories,
numbered AS (
    SELECT *, count(*) FILTER (new_payload) OVER (PARTITION BY order_id, business_date ORDER BY event_no) AS version
    FROM histories
)
SELECT order_id, business_date, version, customer_id, status, arg_min(amount, event_no) AS amount,
    min(ingested_at) AS valid_from,
    lead(min(ingested_at)) OVER (PARTITION BY order_id, business_date ORDER BY version) AS valid_to, count(*) AS events
FROM numbered
GROUP BY order_id, business_date, version, customer_id, status

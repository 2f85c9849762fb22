WITH $events,
dates AS (SELECT DISTINCT CAST(ingested_at AS DATE) AS as_of_date FROM events),
states AS (
    SELECT *, lead(ingested_at) OVER (PARTITION BY order_id, business_date ORDER BY ingested_at,
        event_id) AS replaced_at
    FROM events
)
SELECT as_of_date, count(event_id) AS pending_orders,
    CAST(round(coalesce(sum(exact_amount), 0), 2) AS DOUBLE) AS pending_amount,
    count(*) FILTER (business_date < as_of_date - 2) AS frozen_orders
FROM dates
LEFT JOIN (SELECT * FROM states WHERE status = 'pending')
    ON CAST(ingested_at AS DATE) <= as_of_date AND coalesce(CAST(replaced_at AS DATE), DATE 'infinity') > as_of_date
GROUP BY as_of_date

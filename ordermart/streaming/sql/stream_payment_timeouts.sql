WITH $events, $payments,
deadlines AS (SELECT *, pending_at + INTERVAL 48 HOURS AS deadline, paid_at <= deadline AS in_time FROM payments)
SELECT order_id, business_date, pending_at, CASE WHEN in_time THEN paid_at END AS paid_at,
    CASE WHEN in_time THEN 'paid' WHEN (SELECT max(ingested_at) FROM events) > deadline THEN 'timed_out'
        ELSE 'waiting' END AS outcome
FROM deadlines

WITH $events,
selected AS (SELECT * FROM events WHERE lag_days <= 2),
$kept
SELECT late.event_id, order_id, business_date, late.status, late.amount, late.lag_days,
    kept.event_id AS frozen_event_id,
    CASE WHEN kept.event_id IS NULL THEN 'missing_order'
        WHEN (kept.customer_id, kept.status, kept.exact_amount) = (late.customer_id, late.status, late.exact_amount)
            THEN 'harmless'
        ELSE 'changed' END AS effect
FROM events late LEFT JOIN kept USING (order_id, business_date)
WHERE late.lag_days > 2

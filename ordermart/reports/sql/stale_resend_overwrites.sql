WITH $histories,
compared AS (
    SELECT order_id, business_date, winner.event_id AS winning_event_id, winner.status AS winning_status,
        winner.amount AS winning_amount, other.event_no, other.event_id, other.status, other.amount,
        (other.customer_id, other.status, other.exact_amount) = (winner.customer_id, winner.status, winner.exact_amount)
            AS alike
    FROM histories winner JOIN histories other USING (order_id, business_date)
    WHERE winner.is_latest
)
SELECT order_id, business_date, arg_min(event_id, event_no) FILTER (alike) AS original_event_id,
    winning_event_id, winning_status, winning_amount,
    arg_max(event_id, event_no) FILTER (NOT alike) AS overwritten_event_id,
    arg_max(status, event_no) FILTER (NOT alike) AS overwritten_status,
    arg_max(amount, event_no) FILTER (NOT alike) AS overwritten_amount
FROM compared
GROUP BY ALL
HAVING min(event_no) FILTER (alike) < max(event_no) FILTER (NOT alike)

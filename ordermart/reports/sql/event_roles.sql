WITH $histories
SELECT event_id, order_id, business_date, event_no, previous_event_id,
    CASE WHEN event_no = 1 THEN 'first' WHEN new_status THEN 'status_update' WHEN new_payload THEN 'correction'
        ELSE 'resend' END AS role,
    is_latest
FROM histories

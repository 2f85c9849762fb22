whole_deliveries AS (SELECT DISTINCT * FROM order_deliveries WHERE COLUMNS(*) IS NOT NULL),
first_deliveries AS (
    SELECT * EXCLUDE (delivery_seq) FROM whole_deliveries
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_seq) = 1
),
appended AS (SELECT * FROM first_deliveries WHERE event_id NOT IN (SELECT event_id FROM orders_raw))

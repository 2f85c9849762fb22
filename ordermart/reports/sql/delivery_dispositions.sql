WITH $deliveries,
offered AS (
    SELECT delivery_seq, event_id, count(*) AS copies,
        concat_ws(',', if(event_id IS NULL, 'event_id', NULL), if(order_id IS NULL, 'order_id', NULL),
            if(customer_id IS NULL, 'customer_id', NULL), if(status IS NULL, 'status', NULL),
            if(amount IS NULL, 'amount', NULL), if(business_date IS NULL, 'business_date', NULL),
            if(ingested_at IS NULL, 'ingested_at', NULL),
                if(source_file IS NULL, 'source_file', NULL)) AS missing_columns
    FROM order_deliveries
    GROUP BY ALL
)
SELECT *, CASE WHEN missing_columns <> '' THEN 'incomplete'
    WHEN event_id IN (SELECT event_id FROM orders_raw) THEN 'already_logged'
    WHEN delivery_seq IN (SELECT min(delivery_seq) FROM whole_deliveries GROUP BY event_id) THEN 'new'
    ELSE 'repeat' END AS verdict
FROM offered

WITH $deliveries
SELECT * FROM orders_raw UNION ALL SELECT * FROM appended

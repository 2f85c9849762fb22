$deliveries,
log AS (SELECT * FROM orders_raw UNION ALL SELECT * FROM appended),
$typed_log

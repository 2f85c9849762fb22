log AS (SELECT * FROM orders_raw),
$typed_log

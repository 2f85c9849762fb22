SELECT * FROM orders_raw

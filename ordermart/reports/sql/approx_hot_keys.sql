SELECT key_kind, key_value, count(*) AS events_estimate, (SELECT count(*) FROM orders_raw) AS total_events
FROM (SELECT unnest(['customer', 'order']) AS key_kind, unnest([customer_id, order_id]) AS key_value FROM orders_raw)
GROUP BY key_kind, key_value
HAVING 500 * count(*) >= (SELECT count(*) FROM orders_raw)

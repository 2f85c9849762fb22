SELECT event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file FROM order_deliveries

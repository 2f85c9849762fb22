WITH $event_summary
SELECT business_date, status, orders_count FROM summary

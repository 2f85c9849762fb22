WITH $event_summary
SELECT business_date, status, customers_count FROM summary

WITH $event_summary
SELECT business_date, status, total_amount FROM summary

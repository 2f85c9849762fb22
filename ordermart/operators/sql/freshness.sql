WITH $event_summary
SELECT business_date, status, max_ingested_at FROM summary

WITH $staged_events
SELECT original.file_name, original.line_no, original.verdict,
    event_id, order_id, customer_id, status, amount, business_date, ingested_at, source_file
FROM typed

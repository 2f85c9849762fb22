WITH $event_summary
SELECT *, DATE '2026-03-16' AS processed_for_date FROM summary

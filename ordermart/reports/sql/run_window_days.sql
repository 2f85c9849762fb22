WITH $events, $request_days
SELECT run_id, process_date, request_days.business_date, count(event_id) AS events, count(DISTINCT order_id) AS orders
FROM request_days
LEFT JOIN events ON events.business_date = request_days.business_date AND CAST(ingested_at AS DATE) <= process_date
GROUP BY ALL

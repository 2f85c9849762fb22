WITH $current_orders
SELECT source_file, count(*) AS events, count(*) - count(lag_days) AS unreadable_events,
    count(*) FILTER (wins) AS winning_events, count(lag_days) FILTER (NOT wins) AS superseded_events,
    count(*) FILTER (lag_days > 2) AS too_late_events,
    min(ingested_at) FILTER (lag_days IS NOT NULL) AS first_ingested_at,
    max(ingested_at) FILTER (lag_days IS NOT NULL) AS last_ingested_at
FROM (SELECT *, event_id IN (SELECT event_id FROM kept) AS wins FROM typed)
GROUP BY source_file

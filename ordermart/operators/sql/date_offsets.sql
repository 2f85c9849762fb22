WITH $events
SELECT event_id, CAST(ingested_at AS DATE) - 2 AS window_start,
    CAST(CAST(ingested_at AS DATE) + 1 AS TIMESTAMP) AS cutoff,
    lag_days BETWEEN 0 AND 2 AS extracted
FROM events

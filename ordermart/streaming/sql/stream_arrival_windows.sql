WITH $events
SELECT time_bucket(INTERVAL 15 MINUTES, ingested_at) - to_minutes(minutes_back) AS window_start, count(*) AS events,
    count(*) FILTER (business_date IS NULL) AS bad_day_events, count(*) FILTER (lag_days > 0) AS late_events,
    count(*) FILTER (lag_days > 2) AS too_late_events
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM typed WHERE ingested_at IS NOT NULL)
GROUP BY window_start

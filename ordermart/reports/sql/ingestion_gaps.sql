WITH $events,
arrivals AS (SELECT split_part(source_file, '_', 1) AS feed, ingested_at FROM typed WHERE ingested_at IS NOT NULL),
gaps AS (
    SELECT feed, lag(ingested_at) OVER (PARTITION BY feed ORDER BY ingested_at) AS gap_start, ingested_at AS gap_end
    FROM arrivals
    QUALIFY gap_end > gap_start + INTERVAL 60 MINUTES
)
SELECT feed, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    count(*) AS catch_up_events
FROM gaps JOIN arrivals USING (feed)
WHERE ingested_at >= gap_end AND ingested_at < gap_end + INTERVAL 30 MINUTES
GROUP BY ALL

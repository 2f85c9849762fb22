WITH $events,
runs AS (SELECT DISTINCT CAST(ingested_at AS DATE) AS process_date FROM typed WHERE ingested_at IS NOT NULL),
windowed AS (
    SELECT *, CAST(ingested_at AS DATE) <= process_date AS extracted
    FROM runs LEFT JOIN typed ON business_date BETWEEN process_date - 2 AND process_date
),
ranked AS (
    SELECT *, extracted AND 1 = row_number() OVER (
        PARTITION BY process_date, extracted, order_id, business_date ORDER BY ingested_at DESC, event_id DESC) AS kept
    FROM windowed
)
SELECT process_date, count(event_id) AS window_events, count(event_id) FILTER (ingested_at IS NULL) AS bad_time_events,
    count(*) FILTER (NOT extracted) AS after_cutoff_events, count(*) FILTER (extracted) AS extracted_events,
    count(*) FILTER (kept) AS kept_events, count(DISTINCT (business_date, status)) FILTER (kept) AS summary_rows
FROM ranked
GROUP BY process_date

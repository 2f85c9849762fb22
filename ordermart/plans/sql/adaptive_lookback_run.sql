WITH $events,
arrivals AS (SELECT lag_days FROM events WHERE CAST(ingested_at AS DATE) = DATE '2026-03-16'),
chosen AS (
    SELECT CAST(coalesce(min(days), 30) AS INT) AS lookback_days
    FROM range(2, 31) candidates(days)
    WHERE 100 * (SELECT count(*) FROM arrivals WHERE lag_days <= days) >= 99 * (SELECT count(*) FROM arrivals)
),
selected AS (
    SELECT * FROM events
    WHERE business_date BETWEEN DATE '2026-03-16' - (SELECT lookback_days FROM chosen) AND DATE '2026-03-16'
        AND ingested_at < TIMESTAMP '2026-03-17 00:00:00'
),
$summary
SELECT *, DATE '2026-03-16' AS processed_for_date, (SELECT lookback_days FROM chosen) AS lookback_days FROM summary

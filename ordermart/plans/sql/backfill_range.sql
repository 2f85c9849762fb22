WITH $events,
selected AS (
    SELECT * FROM events
    WHERE business_date BETWEEN DATE '2026-01-30' AND DATE '2026-03-16'
        AND CAST(ingested_at AS DATE) <= least(business_date + 2, DATE '2026-03-16')
),
$summary
SELECT * FROM stored_summary WHERE business_date NOT BETWEEN DATE '2026-01-30' AND DATE '2026-03-16'
UNION ALL
SELECT *, least(business_date + 2, DATE '2026-03-16'), TIMESTAMP '2026-03-17 00:05:00' FROM summary

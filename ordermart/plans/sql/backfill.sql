WITH $events,
selected AS (
    SELECT * FROM events
    WHERE business_date BETWEEN DATE '2026-02-27' AND DATE '2026-03-01'
        AND ingested_at < TIMESTAMP '2026-03-02 00:00:00'
),
$summary
SELECT * FROM stored_summary WHERE business_date NOT BETWEEN DATE '2026-02-27' AND DATE '2026-03-01'
UNION ALL
SELECT *, DATE '2026-03-01', TIMESTAMP '2026-03-02 00:05:00' FROM summary

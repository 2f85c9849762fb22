-- The stored mart after the run for 2026-02-18, taken to start at its scheduled time.
$events,
selected AS (
    SELECT * FROM events
    WHERE business_date BETWEEN DATE '2026-02-16' AND DATE '2026-02-18'
        AND ingested_at < TIMESTAMP '2026-02-19 00:00:00'
),
$summary,
mart AS (
    SELECT * FROM stored_summary WHERE business_date NOT BETWEEN DATE '2026-02-16' AND DATE '2026-02-18'
    UNION ALL
    SELECT *, DATE '2026-02-18', TIMESTAMP '2026-02-19 00:05:00' FROM summary
)

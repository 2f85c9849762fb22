-- From events: those of the run for 2026-03-16.
selected AS (
    SELECT * FROM events
    WHERE business_date BETWEEN DATE '2026-03-14' AND DATE '2026-03-16'
        AND ingested_at < TIMESTAMP '2026-03-17 00:00:00'
)

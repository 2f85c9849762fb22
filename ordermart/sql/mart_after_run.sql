-- From summary: the stored mart after the run for 2026-03-16, taken to start at its scheduled time.
mart AS (
    SELECT * FROM stored_summary WHERE business_date NOT BETWEEN DATE '2026-03-14' AND DATE '2026-03-16'
    UNION ALL
    SELECT *, DATE '2026-03-16', TIMESTAMP '2026-03-17 00:05:00' FROM summary
)

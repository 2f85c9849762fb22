WITH $events, $run_events, $summary,
mart AS (SELECT *, DATE '2026-03-16' AS processed_for_date, TIMESTAMP '2026-03-17 00:05:00' AS processed_at
    FROM summary),
$mart_as_text
SELECT * FROM mart_text

WITH $staged_events,
selected AS (
    SELECT * FROM typed
    WHERE original.process_date = DATE '2026-03-16' AND business_date BETWEEN DATE '2026-03-14' AND DATE '2026-03-16'
),
$kept_records, $figures, $mart_after_run
SELECT * FROM mart

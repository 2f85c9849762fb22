WITH $events, $request_days,
last_runs AS (
    SELECT * FROM request_days
    QUALIFY row_number() OVER (PARTITION BY business_date ORDER BY triggered_at DESC, run_id DESC) = 1
),
selected AS (SELECT * FROM events JOIN last_runs USING (business_date) WHERE CAST(ingested_at AS DATE) <= process_date),
$summary
SELECT * FROM stored_summary WHERE business_date NOT IN (SELECT business_date FROM last_runs)
UNION ALL
SELECT summary.*, process_date, triggered_at FROM summary JOIN last_runs USING (business_date)

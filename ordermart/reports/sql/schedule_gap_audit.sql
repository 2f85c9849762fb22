WITH $events, $request_days,
calendar AS (
    SELECT CAST(unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY)) AS DATE) AS business_date,
        max(logical_date) AS last_date
    FROM run_requests
),
last_runs AS (
    SELECT business_date, run_id, process_date, max(process_date) OVER (PARTITION BY business_date) AS furthest
    FROM request_days
    QUALIFY row_number() OVER (PARTITION BY business_date ORDER BY triggered_at DESC, run_id DESC) = 1
),
days AS (
    SELECT business_date, least(business_date + 2, last_date) AS due_date, run_id AS last_run_id,
        process_date AS processed_for_date,
        CASE WHEN run_id IS NULL THEN 'never_run' WHEN process_date >= due_date THEN 'complete'
            WHEN furthest > process_date THEN 'rolled_back' ELSE 'cut_short' END AS verdict
    FROM calendar LEFT JOIN last_runs USING (business_date)
)
SELECT days.*, count(event_id) AS missed_events, count(DISTINCT order_id) AS affected_orders
FROM days LEFT JOIN events ON events.business_date = days.business_date AND CAST(ingested_at AS DATE) <= due_date
    AND (processed_for_date IS NULL OR CAST(ingested_at AS DATE) > processed_for_date)
GROUP BY ALL

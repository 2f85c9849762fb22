requests AS (
    SELECT run_id, triggered_at, coalesce(lookback_days, 2) AS lookback,
        CASE WHEN run_requests.process_date IS NULL THEN logical_date
            WHEN regexp_full_match(run_requests.process_date, '\d{4}-\d\d-\d\d') AND run_requests.process_date >= '0001'
            THEN TRY_CAST(run_requests.process_date AS DATE) END AS process_date
    FROM run_requests
),
request_days AS (
    SELECT run_id, triggered_at, process_date, process_date - CAST(unnest(range(lookback + 1)) AS INT) AS business_date
    FROM requests
    WHERE process_date IS NOT NULL AND lookback >= 0
)

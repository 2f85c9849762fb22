WITH $events,
days AS (SELECT DATE '2026-02-18' - CAST(unnest(range(3)) AS INT) AS business_date)
SELECT days.business_date, count(event_id) AS events, count(event_id) = 0 AS cleared
FROM days LEFT JOIN events ON events.business_date = days.business_date
    AND ingested_at < TIMESTAMP '2026-02-19 00:00:00'
GROUP BY days.business_date

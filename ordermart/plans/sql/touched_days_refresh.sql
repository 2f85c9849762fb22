WITH $events_after_append,
touched AS (SELECT business_date FROM events WHERE event_id IN (SELECT event_id FROM appended)),
selected AS (SELECT * FROM events WHERE business_date IN (SELECT business_date FROM touched)),
$summary
SELECT * EXCLUDE (processed_for_date, processed_at), false AS refreshed
FROM stored_summary
WHERE business_date NOT IN (SELECT business_date FROM touched)
UNION ALL
SELECT *, true FROM summary

WITH $events,
selected AS (SELECT * FROM events WHERE lag_days <= 2),
$summary
SELECT * FROM summary

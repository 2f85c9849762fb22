$events,
selected AS (SELECT * FROM events),
$kept

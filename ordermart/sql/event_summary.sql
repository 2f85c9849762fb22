$events,
kept AS (SELECT * FROM typed WHERE business_date IS NOT NULL),
$figures

WITH log AS (SELECT * FROM order_deliveries),
$typed_log,
kept AS (SELECT * FROM typed),
$figures
SELECT business_date, count(*) AS summary_rows,
    count(*) FILTER (business_date IS NULL OR status IS NULL OR total_amount IS NULL) AS incomplete_rows,
    count(*) - count(DISTINCT [status]) AS repeated_keys
FROM summary
GROUP BY business_date

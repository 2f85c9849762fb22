WITH $events,
selected AS (SELECT * FROM events WHERE lag_days <= 2),
$kept
SELECT business_date, status, source_file, count(*) AS orders_count,
    CAST(round(sum(exact_amount), 2) AS DOUBLE) AS total_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY business_date, status) AS orders_share
FROM kept
GROUP BY business_date, status, source_file

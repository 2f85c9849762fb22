WITH log AS (SELECT * FROM order_deliveries),
$typed_log,
names(column_name, is_text) AS (
    VALUES ('event_id', false), ('order_id', false), ('customer_id', false), ('status', true), ('amount', false),
        ('business_date', true), ('ingested_at', true), ('source_file', true)
),
cells(column_name, cell, unreadable) AS (
    SELECT 'event_id', CAST(event_id AS VARCHAR), false FROM typed
    UNION ALL SELECT 'order_id', CAST(order_id AS VARCHAR), false FROM typed
    UNION ALL SELECT 'customer_id', CAST(customer_id AS VARCHAR), false FROM typed
    UNION ALL SELECT 'status', status, false FROM typed
    UNION ALL SELECT 'amount', CAST(exact_amount AS VARCHAR), false FROM typed
    UNION ALL SELECT 'business_date', day_text, business_date IS NULL FROM typed
    UNION ALL SELECT 'ingested_at', time_text, ingested_at IS NULL FROM typed
    UNION ALL SELECT 'source_file', source_file, false FROM typed
),
counted AS (SELECT *, count(cell) OVER (PARTITION BY column_name, cell) AS occurrences FROM cells)
SELECT column_name, count(occurrences) AS row_count, count(occurrences) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, coalesce(max(occurrences), 0) AS top_count,
    CASE WHEN is_text THEN count(*) FILTER (regexp_full_match(cell, ' *')) END AS blank_count,
    CASE WHEN is_text THEN CAST(coalesce(max(length(cell)), 0) AS INT) END AS max_length,
    CASE WHEN column_name IN ('business_date', 'ingested_at')
        THEN count(cell) FILTER (unreadable) END AS unreadable_count
FROM names LEFT JOIN counted USING (column_name)
GROUP BY column_name, is_text

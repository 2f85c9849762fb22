WITH $staged_events,
selected AS (SELECT * FROM events),
$kept_records,
later AS (SELECT *, original.process_date AS process_date FROM kept),
earlier AS (SELECT *, original.process_date + 1 AS process_date FROM kept)
SELECT process_date, order_id, business_date,
    CASE WHEN earlier.event_id IS NULL THEN 'added' WHEN later.event_id IS NULL
        THEN 'removed' ELSE 'changed' END AS change,
    earlier.event_id AS old_event_id, later.event_id AS new_event_id, earlier.status AS old_status,
    later.status AS new_status, earlier.amount AS old_amount, later.amount AS new_amount
FROM earlier FULL JOIN later USING (process_date, order_id, business_date)
WHERE business_date BETWEEN process_date - 2 AND process_date - 1
    AND process_date IN (SELECT process_date FROM staging_lines INTERSECT SELECT process_date + 1 FROM staging_lines)
    AND (earlier.customer_id, earlier.status, earlier.exact_amount)
        IS DISTINCT FROM (later.customer_id, later.status, later.exact_amount)

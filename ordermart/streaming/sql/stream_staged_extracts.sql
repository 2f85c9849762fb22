WITH $staged_events,
last_extracts AS (
    SELECT business_date, max(process_date) AS process_date
    FROM (SELECT DISTINCT process_date, process_date - unnest([0, 1, 2]) AS business_date FROM staging_lines)
    GROUP BY business_date
),
selected AS (SELECT * FROM typed JOIN last_extracts USING (business_date) WHERE original.process_date = process_date),
$kept_records, $figures
SELECT * EXCLUDE (processed_at) FROM stored_summary WHERE business_date NOT IN (SELECT business_date FROM last_extracts)
UNION ALL
SELECT summary.*, process_date FROM summary JOIN last_extracts USING (business_date)

-- The staged records as a log; original has each one's file_name, line_no, process_date and verdict.
split_records AS (
    SELECT file_name, line_no, process_date,
        regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){8}') AS shaped,
        [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)] AS fields
    FROM staging_lines
    WHERE line_no <> 1
),
checked_records AS (
    SELECT *, CASE
        WHEN NOT shaped THEN 'bad_shape'
        WHEN len([id FOR id IN fields[1:3] IF regexp_full_match(id, '-?\d+')
            AND TRY_CAST(id AS BIGINT) IS NOT NULL]) = 3
            AND regexp_full_match(fields[5], '-?\d+(\.\d+)?([eE][+-]?\d+)?') AND isfinite(TRY_CAST(fields[5] AS DOUBLE))
            THEN 'sound'
        ELSE 'bad_number' END AS verdict
    FROM split_records
),
log AS (
    SELECT file_name, line_no, process_date, verdict,
        CAST(sound[1] AS BIGINT) AS event_id, CAST(sound[2] AS BIGINT) AS order_id,
        CAST(sound[3] AS BIGINT) AS customer_id, sound[4] AS status, CAST(sound[5] AS DOUBLE) AS amount,
        sound[6] AS business_date, sound[7] AS ingested_at, sound[8] AS source_file
    FROM (SELECT *, CASE WHEN verdict = 'sound' THEN fields END AS sound FROM checked_records)
),
$typed_log

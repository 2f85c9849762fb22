$message_objects,
field_kinds AS (
    SELECT message_id, place, name, coalesce(json_type(body, '$.' || name), 'NULL') AS kind,
        json_extract_string(body, '$.' || name) AS text
    FROM (
        SELECT *, unnest(range(8)) AS place,
            unnest(['event_id', 'order_id', 'customer_id', 'status', 'amount', 'business_date', 'ingested_at',
                'source_file']) AS name
        FROM message_objects WHERE body IS NOT NULL
    )
),
faults AS (
    SELECT message_id, arg_min(name, place) FILTER (kind = 'NULL') AS missing,
        arg_min(name, place) FILTER (NOT CASE
            WHEN place < 3 THEN kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(text AS BIGINT) IS NOT NULL
            WHEN name = 'amount' THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            ELSE kind = 'VARCHAR' END) AS mistyped
    FROM field_kinds
    GROUP BY message_id
),
validated AS (
    SELECT message_id, verdict, coalesce(missing, mistyped) AS bad_field,
        CAST(valid ->> 'event_id' AS BIGINT) AS event_id, CAST(valid ->> 'order_id' AS BIGINT) AS order_id,
        CAST(valid ->> 'customer_id' AS BIGINT) AS customer_id, valid ->> 'status' AS status,
        CAST(valid ->> 'amount' AS DOUBLE) AS amount, valid ->> 'business_date' AS business_date,
        valid ->> 'ingested_at' AS ingested_at, valid ->> 'source_file' AS source_file
    FROM (
        SELECT *,
            CASE WHEN body IS NULL THEN 'not_object' WHEN missing IS NOT NULL THEN 'missing_field'
                WHEN mistyped IS NOT NULL THEN 'wrong_type' ELSE 'valid' END AS verdict,
            CASE WHEN verdict = 'valid' THEN body END AS valid
        FROM message_objects LEFT JOIN faults USING (message_id)
    )
)

WITH $message_objects,
objects AS (
    SELECT CAST(received_at AS DATE) AS received_date, body, count(*) OVER (PARTITION BY received_date) AS day_messages
    FROM message_objects
    WHERE body IS NOT NULL
),
fields AS (
    SELECT received_date, day_messages, field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type
    FROM (SELECT *, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind FROM objects)
)
SELECT received_date, field_name, json_type, count(*) AS messages, count(*) / day_messages AS share,
    field_name IN ('event_id', 'order_id', 'customer_id', 'amount') AND json_type = 'number'
        OR field_name IN ('status', 'business_date', 'ingested_at', 'source_file') AND json_type = 'string' AS expected,
    min(received_date) OVER (PARTITION BY field_name, json_type) AS first_seen
FROM fields
GROUP BY received_date, field_name, json_type, day_messages

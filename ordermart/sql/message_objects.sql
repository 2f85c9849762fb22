message_objects AS (
    SELECT DISTINCT message_id, received_at,
        CASE WHEN NOT json_valid(payload) THEN NULL WHEN json_type(payload) = 'OBJECT' THEN payload END AS body
    FROM order_messages
)

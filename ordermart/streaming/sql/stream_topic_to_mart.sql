WITH $validated_messages,
log AS (
    SELECT * FROM validated WHERE verdict = 'valid'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id) = 1
),
$typed_log,
selected AS (SELECT * FROM events),
$summary
SELECT * FROM summary

-- From selected: the latest staged record of each order-day within its extract.
kept AS (
    SELECT * FROM selected
    QUALIFY row_number() OVER (
        PARTITION BY original.process_date, order_id, business_date
        ORDER BY ingested_at DESC NULLS LAST, event_id DESC, original.file_name DESC, original.line_no DESC) = 1
)

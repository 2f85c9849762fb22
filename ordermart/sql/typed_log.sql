-- From log: typed has every event, with nulls for unreadable days and times, and events only the readable ones.
typed AS (
    SELECT *, CAST(CAST(ingested_at AS DATE) - business_date AS INTEGER) AS lag_days
    FROM (
        SELECT event_id, order_id, customer_id, status, amount,
            CASE WHEN regexp_full_match(log.business_date, '\d{4}-\d\d-\d\d') AND log.business_date >= '0001'
                THEN TRY_CAST(log.business_date AS DATE) END AS business_date,
            CASE WHEN log.ingested_at >= '0001' AND regexp_full_match(log.ingested_at,
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
                THEN TRY_CAST(regexp_extract(log.ingested_at, '^.{19}(\.\d+)?') AS TIMESTAMP) - to_minutes(
                    CASE log.ingested_at[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
                    * coalesce(TRY_CAST(log.ingested_at[-5:-4] AS INT) * 60 + TRY_CAST(log.ingested_at[-2:] AS INT), 0))
                END AS ingested_at,
            source_file,
            log.business_date AS day_text, log.ingested_at AS time_text,
            TRY_CAST(amount AS DECIMAL(38, 6)) AS exact_amount,
            log AS original
        FROM log
    )
),
events AS (SELECT * FROM typed WHERE business_date IS NOT NULL AND ingested_at IS NOT NULL)

-- From mart: its rows as the text of the CSV copy.
mart_text AS (
    SELECT CAST(business_date AS VARCHAR) AS business_date, status, CAST(orders_count AS VARCHAR) AS orders_count,
        CAST(customers_count AS VARCHAR) AS customers_count,
        regexp_replace(CAST(round(CAST(total_amount AS DECIMAL(38, 6)), 2) AS VARCHAR), '0$', '') AS total_amount,
        replace(strftime(max_ingested_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS max_ingested_at,
        CAST(processed_for_date AS VARCHAR) AS processed_for_date,
        replace(strftime(processed_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS processed_at
    FROM mart
)

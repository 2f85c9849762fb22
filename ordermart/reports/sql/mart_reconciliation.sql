WITH $events,
runs AS (SELECT business_date, max(processed_for_date) AS process_date FROM stored_summary GROUP BY business_date),
selected AS (SELECT * FROM events JOIN runs USING (business_date) WHERE CAST(ingested_at AS DATE) <= process_date),
$summary
SELECT business_date, status, mart.orders_count AS stored_orders, summary.orders_count AS log_orders,
    mart.customers_count AS stored_customers, summary.customers_count AS log_customers,
    mart.total_amount AS stored_amount, summary.total_amount AS log_amount,
    CASE WHEN log_orders IS NULL THEN 'only_stored' WHEN stored_orders IS NULL THEN 'only_log'
        WHEN stored_orders = log_orders AND stored_customers = log_customers
            AND abs(CAST(stored_amount AS DECIMAL(30, 6)) - CAST(log_amount AS DECIMAL(30, 6))) < 0.005 THEN 'match'
        ELSE 'differs' END AS verdict
FROM stored_summary mart FULL JOIN summary USING (business_date, status)

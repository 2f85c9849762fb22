WITH $deliveries,
holders AS (SELECT *, 'log' AS held_by FROM orders_raw UNION ALL SELECT *, 'batch' FROM appended)
SELECT delivery_seq, event_id, held_by,
    concat_ws(',', if(offered.order_id <> kept.order_id, 'order_id', NULL),
        if(offered.customer_id <> kept.customer_id, 'customer_id', NULL),
        if(offered.status <> kept.status, 'status', NULL),
        if(CAST(offered.amount AS DECIMAL(38, 6)) <> CAST(kept.amount AS DECIMAL(38, 6)), 'amount', NULL),
        if(offered.business_date <> kept.business_date, 'business_date', NULL),
        if(offered.ingested_at <> kept.ingested_at, 'ingested_at', NULL),
        if(offered.source_file <> kept.source_file, 'source_file', NULL)) AS changed_columns,
    kept.amount AS kept_amount, offered.amount AS offered_amount
FROM whole_deliveries offered JOIN holders kept USING (event_id)
WHERE changed_columns <> ''

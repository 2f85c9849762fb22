SELECT event_id, amount, CAST(round(TRY_CAST(amount AS DECIMAL(38, 6)), 2) AS DOUBLE) AS rounded_amount FROM orders_raw

WITH $current_orders, $figures
SELECT *, business_date IN (SELECT business_date FROM events WHERE lag_days > 2) AS restated FROM summary

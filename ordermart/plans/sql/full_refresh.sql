WITH $current_orders, $figures
SELECT * FROM summary

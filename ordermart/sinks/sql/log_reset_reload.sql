WITH $deliveries
SELECT * FROM first_deliveries

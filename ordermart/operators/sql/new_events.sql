WITH $deliveries
SELECT * FROM appended

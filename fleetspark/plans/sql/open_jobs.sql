SELECT maintenance_id, vehicle_id, cost_type, CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) AS amount, entry_date,
       CAST(datediff('day', CAST(entry_date AS DATE), DATE '2024-07-01') AS BIGINT) AS days_open
FROM raw_maintenance_costs WHERE return_date IS NULL

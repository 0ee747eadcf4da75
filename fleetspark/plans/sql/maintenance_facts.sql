SELECT maintenance_id, vehicle_id, cost_type, CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) AS amount, entry_date, return_date,
       CAST(datediff('day', CAST(entry_date AS DATE), COALESCE(CAST(return_date AS DATE), DATE '2024-07-01')) AS BIGINT) AS maintenance_days,
       return_date IS NOT NULL AS is_closed
FROM raw_maintenance_costs

SELECT maintenance_id, vehicle_id, cost_type, CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) AS amount, entry_date, return_date
FROM raw_maintenance_costs

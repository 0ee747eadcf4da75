SELECT maintenance_id, vehicle_id, entry_date, return_date,
       CAST(datediff('day', CAST(entry_date AS DATE), CAST(return_date AS DATE)) AS BIGINT) AS days
FROM raw_maintenance_costs
WHERE entry_date IS NOT NULL AND return_date IS NOT NULL AND return_date < entry_date

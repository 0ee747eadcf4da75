SELECT DISTINCT maintenance_id, vehicle_id, entry_date,
       CAST(datediff('day', CAST(entry_date AS DATE) + 999,
                     LEAST(COALESCE(CAST(return_date AS DATE), DATE '2024-07-01'), DATE '2024-07-01')) AS BIGINT) AS days_dropped
FROM raw_maintenance_costs
WHERE LEAST(COALESCE(CAST(return_date AS DATE), DATE '2024-07-01'), DATE '2024-07-01') > CAST(entry_date AS DATE) + 999

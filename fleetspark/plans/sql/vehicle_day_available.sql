SELECT CAST(1 AS BIGINT) AS vehicle_id, DATE '2024-03-15' AS check_date,
       COUNT(m.maintenance_id) = 0 AS is_available, MIN(m.maintenance_id) AS maintenance_id
FROM (SELECT CAST(1 AS BIGINT) AS vehicle_id, DATE '2024-03-15' AS check_date) p
LEFT JOIN raw_maintenance_costs m
  ON m.vehicle_id = p.vehicle_id AND CAST(p.check_date AS TIMESTAMP) BETWEEN m.entry_date
             AND COALESCE(m.return_date, TIMESTAMP '2024-07-01 00:00:00')

SELECT 'raw_maintenance_costs' AS table_name, vehicle_id, CAST(COUNT(*) AS BIGINT) AS occurrences FROM raw_maintenance_costs WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM raw_vehicles WHERE vehicle_id IS NOT NULL) GROUP BY vehicle_id
UNION ALL
SELECT 'raw_telemetry' AS table_name, vehicle_id, CAST(COUNT(*) AS BIGINT) AS occurrences FROM raw_telemetry WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM raw_vehicles WHERE vehicle_id IS NOT NULL) GROUP BY vehicle_id

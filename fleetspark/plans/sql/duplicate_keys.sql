SELECT 'raw_vehicles' AS table_name, 'vehicle_id' AS column_name, CAST(vehicle_id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM raw_vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'raw_vehicles' AS table_name, 'plate' AS column_name, CAST(plate AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM raw_vehicles WHERE plate IS NOT NULL GROUP BY plate HAVING COUNT(*) > 1
UNION ALL
SELECT 'raw_maintenance_costs' AS table_name, 'maintenance_id' AS column_name, CAST(maintenance_id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM raw_maintenance_costs WHERE maintenance_id IS NOT NULL GROUP BY maintenance_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'raw_telemetry' AS table_name, 'event_id' AS column_name, CAST(event_id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM raw_telemetry WHERE event_id IS NOT NULL GROUP BY event_id HAVING COUNT(*) > 1

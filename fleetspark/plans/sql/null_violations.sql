SELECT 'raw_vehicles' AS table_name, 'vehicle_id' AS column_name, CAST(COUNT(*) FILTER (WHERE "vehicle_id" IS NULL) AS BIGINT) AS failures FROM raw_vehicles
UNION ALL
SELECT 'raw_vehicles' AS table_name, 'plate' AS column_name, CAST(COUNT(*) FILTER (WHERE "plate" IS NULL) AS BIGINT) AS failures FROM raw_vehicles
UNION ALL
SELECT 'raw_vehicles' AS table_name, 'type' AS column_name, CAST(COUNT(*) FILTER (WHERE "type" IS NULL) AS BIGINT) AS failures FROM raw_vehicles
UNION ALL
SELECT 'raw_vehicles' AS table_name, 'status' AS column_name, CAST(COUNT(*) FILTER (WHERE "status" IS NULL) AS BIGINT) AS failures FROM raw_vehicles
UNION ALL
SELECT 'raw_maintenance_costs' AS table_name, 'maintenance_id' AS column_name, CAST(COUNT(*) FILTER (WHERE "maintenance_id" IS NULL) AS BIGINT) AS failures FROM raw_maintenance_costs
UNION ALL
SELECT 'raw_maintenance_costs' AS table_name, 'vehicle_id' AS column_name, CAST(COUNT(*) FILTER (WHERE "vehicle_id" IS NULL) AS BIGINT) AS failures FROM raw_maintenance_costs
UNION ALL
SELECT 'raw_maintenance_costs' AS table_name, 'cost_type' AS column_name, CAST(COUNT(*) FILTER (WHERE "cost_type" IS NULL) AS BIGINT) AS failures FROM raw_maintenance_costs
UNION ALL
SELECT 'raw_maintenance_costs' AS table_name, 'amount' AS column_name, CAST(COUNT(*) FILTER (WHERE "amount" IS NULL) AS BIGINT) AS failures FROM raw_maintenance_costs
UNION ALL
SELECT 'raw_maintenance_costs' AS table_name, 'entry_date' AS column_name, CAST(COUNT(*) FILTER (WHERE "entry_date" IS NULL) AS BIGINT) AS failures FROM raw_maintenance_costs
UNION ALL
SELECT 'raw_telemetry' AS table_name, 'event_id' AS column_name, CAST(COUNT(*) FILTER (WHERE "event_id" IS NULL) AS BIGINT) AS failures FROM raw_telemetry
UNION ALL
SELECT 'raw_telemetry' AS table_name, 'vehicle_id' AS column_name, CAST(COUNT(*) FILTER (WHERE "vehicle_id" IS NULL) AS BIGINT) AS failures FROM raw_telemetry
UNION ALL
SELECT 'raw_telemetry' AS table_name, 'timestamp' AS column_name, CAST(COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS failures FROM raw_telemetry
UNION ALL
SELECT 'raw_telemetry' AS table_name, 'odometer_value' AS column_name, CAST(COUNT(*) FILTER (WHERE "odometer_value" IS NULL) AS BIGINT) AS failures FROM raw_telemetry
UNION ALL
SELECT 'raw_telemetry' AS table_name, 'engine_status' AS column_name, CAST(COUNT(*) FILTER (WHERE "engine_status" IS NULL) AS BIGINT) AS failures FROM raw_telemetry
UNION ALL
SELECT 'raw_telemetry' AS table_name, 'speed' AS column_name, CAST(COUNT(*) FILTER (WHERE "speed" IS NULL) AS BIGINT) AS failures FROM raw_telemetry

SELECT 'raw_telemetry' AS table_name, 'timestamp' AS column_name, CAST(COUNT(*) FILTER (WHERE CAST("timestamp" AS DATE) > DATE '2024-07-01') AS BIGINT) AS "rows", MAX("timestamp") FILTER (WHERE CAST("timestamp" AS DATE) > DATE '2024-07-01') AS latest FROM raw_telemetry
UNION ALL
SELECT 'late_telemetry' AS table_name, 'timestamp' AS column_name, CAST(COUNT(*) FILTER (WHERE CAST("timestamp" AS DATE) > DATE '2024-07-01') AS BIGINT) AS "rows", MAX("timestamp") FILTER (WHERE CAST("timestamp" AS DATE) > DATE '2024-07-01') AS latest FROM late_telemetry
UNION ALL
SELECT 'raw_maintenance_costs' AS table_name, 'entry_date' AS column_name, CAST(COUNT(*) FILTER (WHERE CAST(entry_date AS DATE) > DATE '2024-07-01') AS BIGINT) AS "rows", MAX(entry_date) FILTER (WHERE CAST(entry_date AS DATE) > DATE '2024-07-01') AS latest FROM raw_maintenance_costs
UNION ALL
SELECT 'raw_maintenance_costs' AS table_name, 'return_date' AS column_name, CAST(COUNT(*) FILTER (WHERE CAST(return_date AS DATE) > DATE '2024-07-01') AS BIGINT) AS "rows", MAX(return_date) FILTER (WHERE CAST(return_date AS DATE) > DATE '2024-07-01') AS latest FROM raw_maintenance_costs

SELECT 'raw_vehicles' AS table_name, 'type' AS column_name, "type" AS value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM raw_vehicles WHERE "type" IS NOT NULL AND "type" NOT IN ('Truck', 'Van', 'Car') GROUP BY "type"
UNION ALL
SELECT 'raw_vehicles' AS table_name, 'status' AS column_name, "status" AS value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM raw_vehicles WHERE "status" IS NOT NULL AND "status" NOT IN ('Active', 'Sold', 'Totaled') GROUP BY "status"
UNION ALL
SELECT 'raw_maintenance_costs' AS table_name, 'cost_type' AS column_name, "cost_type" AS value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM raw_maintenance_costs WHERE "cost_type" IS NOT NULL AND "cost_type" NOT IN ('Preventiva', 'Corretiva') GROUP BY "cost_type"

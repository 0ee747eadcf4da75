WITH scored AS (
    SELECT event_id, vehicle_id, "timestamp", odometer_value, engine_status, speed,
           CAST("timestamp" AS DATE) AS "date",
           LAG(odometer_value) OVER (PARTITION BY vehicle_id
                                     ORDER BY "timestamp" ASC NULLS LAST, event_id,
                                              odometer_value ASC NULLS FIRST,
                                              speed ASC NULLS FIRST,
                                              engine_status ASC NULLS FIRST) AS prev
    FROM raw_telemetry
),
km AS (
    SELECT *, CASE WHEN engine_status AND prev IS NOT NULL AND odometer_value >= prev
                   THEN odometer_value - prev ELSE 0.0 END AS km_driven
    FROM scored
),
daily AS (
    SELECT vehicle_id, "date",
           CAST(SUM(km_driven) AS DOUBLE) AS total_km_driven,
           CAST(COUNT(*) AS BIGINT) AS total_events,
           AVG(speed) AS avg_speed,
           MAX(speed) AS max_speed,
           CAST(COUNT(*) FILTER (WHERE engine_status) AS BIGINT) AS engine_on_events
    FROM km
    GROUP BY vehicle_id, "date"
),
monthly_km AS (
    SELECT vehicle_id, CAST(date_trunc('month', "date") AS DATE) AS period_start,
           SUM(total_km_driven) AS total_km_driven
    FROM daily
    GROUP BY 1, 2
),
costs AS (
    SELECT vehicle_id, CAST(date_trunc('month', entry_date) AS DATE) AS period_start,
           CAST(SUM(CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_costs
    FROM raw_maintenance_costs
    WHERE return_date IS NOT NULL
    GROUP BY 1, 2
),
cpk AS (
    SELECT v.vehicle_id, v.plate, v."type", c.period_start, last_day(c.period_start) AS period_end,
           CAST(COALESCE(c.total_costs, 0) AS DECIMAL(20,2)) AS total_costs,
           COALESCE(k.total_km_driven, 0.0) AS total_km_driven,
           CASE WHEN COALESCE(k.total_km_driven, 0.0) > 0
                THEN CAST(COALESCE(c.total_costs, 0) AS DOUBLE) / k.total_km_driven
                ELSE 0.0 END AS cost_per_km
    FROM raw_vehicles v
    LEFT JOIN costs c ON c.vehicle_id = v.vehicle_id
    LEFT JOIN monthly_km k ON k.vehicle_id = c.vehicle_id AND k.period_start = c.period_start
    WHERE v.status = 'Active'
),
bounds AS (
    SELECT vehicle_id, maintenance_id, CAST(entry_date AS DATE) AS lo,
           LEAST(COALESCE(CAST(return_date AS DATE), DATE '2024-07-01'), DATE '2024-07-01',
                 CAST(entry_date AS DATE) + 999) AS hi
    FROM raw_maintenance_costs
),
downtime AS (
    SELECT vehicle_id, lo + CAST(i AS INTEGER) AS "date", false AS is_available, maintenance_id
    FROM (SELECT vehicle_id, maintenance_id, lo, unnest(range(0, datediff('day', lo, hi) + 1)) AS i
          FROM bounds WHERE lo IS NOT NULL AND hi >= lo) e
),
mdd AS (
    SELECT vehicle_id, CAST(date_trunc('month', "date") AS DATE) AS month_start,
           CAST(COUNT(DISTINCT "date") AS BIGINT) AS maintenance_days
    FROM downtime GROUP BY 1, 2
),
months AS (SELECT DISTINCT month_start FROM mdd),
availability AS (
    SELECT v.vehicle_id, v.plate, v."type", m.month_start AS period_start,
           last_day(m.month_start) AS period_end,
           CAST(day(last_day(m.month_start)) AS BIGINT) AS total_days,
           CAST(day(last_day(m.month_start)) - COALESCE(d.maintenance_days, 0) AS BIGINT) AS available_days,
           CAST(COALESCE(d.maintenance_days, 0) AS BIGINT) AS maintenance_days,
           CAST(day(last_day(m.month_start)) - COALESCE(d.maintenance_days, 0) AS DOUBLE)
               / day(last_day(m.month_start)) * 100 AS availability_rate
    FROM raw_vehicles v
    CROSS JOIN months m
    LEFT JOIN mdd d ON d.vehicle_id = v.vehicle_id AND d.month_start = m.month_start
    WHERE v.status = 'Active'
)
SELECT 'raw_vehicles' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "vehicle_id" IS NULL) AS BIGINT) AS failures FROM raw_vehicles
UNION ALL
SELECT 'raw_vehicles' AS table_name, 'plate' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "plate" IS NULL) AS BIGINT) AS failures FROM raw_vehicles
UNION ALL
SELECT 'raw_vehicles' AS table_name, 'type' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "type" IS NULL) AS BIGINT) AS failures FROM raw_vehicles
UNION ALL
SELECT 'raw_vehicles' AS table_name, 'status' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "status" IS NULL) AS BIGINT) AS failures FROM raw_vehicles
UNION ALL
SELECT 'raw_vehicles', 'vehicle_id', 'unique', CAST(COUNT(*) AS BIGINT) FROM (SELECT vehicle_id FROM raw_vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING COUNT(*) > 1) x
UNION ALL
SELECT 'raw_vehicles', 'plate', 'unique', CAST(COUNT(*) AS BIGINT) FROM (SELECT plate FROM raw_vehicles WHERE plate IS NOT NULL GROUP BY plate HAVING COUNT(*) > 1) x
UNION ALL
SELECT 'raw_vehicles', 'type', 'accepted_values', CAST(COUNT(DISTINCT "type") AS BIGINT) FROM raw_vehicles WHERE "type" IS NOT NULL AND "type" NOT IN ('Truck', 'Van', 'Car')
UNION ALL
SELECT 'raw_vehicles', 'status', 'accepted_values', CAST(COUNT(DISTINCT "status") AS BIGINT) FROM raw_vehicles WHERE "status" IS NOT NULL AND "status" NOT IN ('Active', 'Sold', 'Totaled')
UNION ALL
SELECT 'raw_maintenance_costs' AS table_name, 'maintenance_id' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "maintenance_id" IS NULL) AS BIGINT) AS failures FROM raw_maintenance_costs
UNION ALL
SELECT 'raw_maintenance_costs' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "vehicle_id" IS NULL) AS BIGINT) AS failures FROM raw_maintenance_costs
UNION ALL
SELECT 'raw_maintenance_costs' AS table_name, 'cost_type' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "cost_type" IS NULL) AS BIGINT) AS failures FROM raw_maintenance_costs
UNION ALL
SELECT 'raw_maintenance_costs' AS table_name, 'amount' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "amount" IS NULL) AS BIGINT) AS failures FROM raw_maintenance_costs
UNION ALL
SELECT 'raw_maintenance_costs' AS table_name, 'entry_date' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "entry_date" IS NULL) AS BIGINT) AS failures FROM raw_maintenance_costs
UNION ALL
SELECT 'raw_maintenance_costs', 'maintenance_id', 'unique', CAST(COUNT(*) AS BIGINT) FROM (SELECT maintenance_id FROM raw_maintenance_costs WHERE maintenance_id IS NOT NULL GROUP BY maintenance_id HAVING COUNT(*) > 1) x
UNION ALL
SELECT 'raw_maintenance_costs', 'cost_type', 'accepted_values', CAST(COUNT(DISTINCT "cost_type") AS BIGINT) FROM raw_maintenance_costs WHERE "cost_type" IS NOT NULL AND "cost_type" NOT IN ('Preventiva', 'Corretiva')
UNION ALL
SELECT 'raw_maintenance_costs', 'vehicle_id', 'relationships', CAST(COUNT(*) AS BIGINT) FROM raw_maintenance_costs WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM raw_vehicles WHERE vehicle_id IS NOT NULL)
UNION ALL
SELECT 'raw_telemetry' AS table_name, 'event_id' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "event_id" IS NULL) AS BIGINT) AS failures FROM raw_telemetry
UNION ALL
SELECT 'raw_telemetry' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "vehicle_id" IS NULL) AS BIGINT) AS failures FROM raw_telemetry
UNION ALL
SELECT 'raw_telemetry' AS table_name, 'timestamp' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS failures FROM raw_telemetry
UNION ALL
SELECT 'raw_telemetry' AS table_name, 'odometer_value' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "odometer_value" IS NULL) AS BIGINT) AS failures FROM raw_telemetry
UNION ALL
SELECT 'raw_telemetry' AS table_name, 'engine_status' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "engine_status" IS NULL) AS BIGINT) AS failures FROM raw_telemetry
UNION ALL
SELECT 'raw_telemetry' AS table_name, 'speed' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "speed" IS NULL) AS BIGINT) AS failures FROM raw_telemetry
UNION ALL
SELECT 'raw_telemetry', 'event_id', 'unique', CAST(COUNT(*) AS BIGINT) FROM (SELECT event_id FROM raw_telemetry WHERE event_id IS NOT NULL GROUP BY event_id HAVING COUNT(*) > 1) x
UNION ALL
SELECT 'raw_telemetry', 'vehicle_id', 'relationships', CAST(COUNT(*) AS BIGINT) FROM raw_telemetry WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM raw_vehicles WHERE vehicle_id IS NOT NULL)
UNION ALL
SELECT 'dim_vehicles' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "vehicle_id" IS NULL) AS BIGINT) AS failures FROM raw_vehicles
UNION ALL
SELECT 'dim_vehicles', 'vehicle_id', 'unique', CAST(COUNT(*) AS BIGINT) FROM (SELECT vehicle_id FROM raw_vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING COUNT(*) > 1) x
UNION ALL
SELECT 'maintenance_facts' AS table_name, 'maintenance_id' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "maintenance_id" IS NULL) AS BIGINT) AS failures FROM raw_maintenance_costs
UNION ALL
SELECT 'maintenance_facts' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "vehicle_id" IS NULL) AS BIGINT) AS failures FROM raw_maintenance_costs
UNION ALL
SELECT 'maintenance_facts', 'maintenance_id', 'unique', CAST(COUNT(*) AS BIGINT) FROM (SELECT maintenance_id FROM raw_maintenance_costs WHERE maintenance_id IS NOT NULL GROUP BY maintenance_id HAVING COUNT(*) > 1) x
UNION ALL
SELECT 'telemetry_daily' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "vehicle_id" IS NULL) AS BIGINT) AS failures FROM daily
UNION ALL
SELECT 'telemetry_daily' AS table_name, 'date' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "date" IS NULL) AS BIGINT) AS failures FROM daily
UNION ALL
SELECT 'downtime_days' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "vehicle_id" IS NULL) AS BIGINT) AS failures FROM downtime
UNION ALL
SELECT 'downtime_days' AS table_name, 'date' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "date" IS NULL) AS BIGINT) AS failures FROM downtime
UNION ALL
SELECT 'downtime_days' AS table_name, 'is_available' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "is_available" IS NULL) AS BIGINT) AS failures FROM downtime
UNION ALL
SELECT 'cost_per_km' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "vehicle_id" IS NULL) AS BIGINT) AS failures FROM cpk
UNION ALL
SELECT 'cost_per_km' AS table_name, 'cost_per_km' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "cost_per_km" IS NULL) AS BIGINT) AS failures FROM cpk
UNION ALL
SELECT 'fleet_availability' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "vehicle_id" IS NULL) AS BIGINT) AS failures FROM availability
UNION ALL
SELECT 'fleet_availability' AS table_name, 'availability_rate' AS column_name, 'not_null' AS check_name, CAST(COUNT(*) FILTER (WHERE "availability_rate" IS NULL) AS BIGINT) AS failures FROM availability

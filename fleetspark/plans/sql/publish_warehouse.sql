SELECT 'raw' AS schema_name, 'raw_vehicles' AS relation_name, TRUE AS stores_rows, COUNT(*) AS row_count
FROM raw_vehicles
UNION ALL
SELECT 'raw' AS schema_name, 'raw_maintenance_costs' AS relation_name, TRUE AS stores_rows, COUNT(*) AS row_count
FROM raw_maintenance_costs
UNION ALL
SELECT 'raw' AS schema_name, 'raw_telemetry' AS relation_name, TRUE AS stores_rows, COUNT(*) AS row_count
FROM raw_telemetry
UNION ALL
SELECT 'staging' AS schema_name, 'stage_vehicles' AS relation_name, FALSE AS stores_rows, COUNT(*) AS row_count
FROM (
SELECT vehicle_id, plate, "type", status FROM raw_vehicles
)
UNION ALL
SELECT 'staging' AS schema_name, 'stage_maintenance' AS relation_name, FALSE AS stores_rows, COUNT(*) AS row_count
FROM (
SELECT maintenance_id, vehicle_id, cost_type, CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) AS amount, entry_date, return_date
FROM raw_maintenance_costs
)
UNION ALL
SELECT 'staging' AS schema_name, 'stage_telemetry' AS relation_name, FALSE AS stores_rows, COUNT(*) AS row_count
FROM (
SELECT event_id, vehicle_id, "timestamp", odometer_value, engine_status, speed FROM raw_telemetry
)
UNION ALL
SELECT 'intermediate' AS schema_name, 'dim_vehicles' AS relation_name, TRUE AS stores_rows, COUNT(*) AS row_count
FROM (
SELECT vehicle_id, plate, "type", status FROM raw_vehicles
)
UNION ALL
SELECT 'intermediate' AS schema_name, 'maintenance_facts' AS relation_name, TRUE AS stores_rows, COUNT(*) AS row_count
FROM (
SELECT maintenance_id, vehicle_id, cost_type, CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) AS amount, entry_date, return_date,
       CAST(datediff('day', CAST(entry_date AS DATE), COALESCE(CAST(return_date AS DATE), DATE '2024-07-01')) AS BIGINT) AS maintenance_days,
       return_date IS NOT NULL AS is_closed
FROM raw_maintenance_costs
)
UNION ALL
SELECT 'intermediate' AS schema_name, 'telemetry_daily' AS relation_name, TRUE AS stores_rows, COUNT(*) AS row_count
FROM (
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
)
SELECT * FROM daily
)
UNION ALL
SELECT 'intermediate' AS schema_name, 'downtime_days' AS relation_name, TRUE AS stores_rows, COUNT(*) AS row_count
FROM (
WITH bounds AS (
    SELECT vehicle_id, maintenance_id, CAST(entry_date AS DATE) AS lo,
           LEAST(COALESCE(CAST(return_date AS DATE), DATE '2024-07-01'), DATE '2024-07-01',
                 CAST(entry_date AS DATE) + 999) AS hi
    FROM raw_maintenance_costs
),
downtime AS (
    SELECT vehicle_id, lo + CAST(i AS INTEGER) AS "date", false AS is_available, maintenance_id
    FROM (SELECT vehicle_id, maintenance_id, lo, unnest(range(0, datediff('day', lo, hi) + 1)) AS i
          FROM bounds WHERE lo IS NOT NULL AND hi >= lo) e
)
SELECT vehicle_id, "date", is_available, maintenance_id FROM downtime
)
UNION ALL
SELECT 'marts' AS schema_name, 'cost_per_km' AS relation_name, TRUE AS stores_rows, COUNT(*) AS row_count
FROM (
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
)
SELECT * FROM cpk
)
UNION ALL
SELECT 'marts' AS schema_name, 'fleet_availability' AS relation_name, TRUE AS stores_rows, COUNT(*) AS row_count
FROM (
WITH bounds AS (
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
SELECT * FROM availability
)

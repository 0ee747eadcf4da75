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
v AS (
    SELECT vehicle_id, status FROM raw_vehicles
    QUALIFY ROW_NUMBER() OVER (PARTITION BY vehicle_id ORDER BY status NULLS FIRST) = 1
),
k AS (SELECT vehicle_id, SUM(total_km_driven) AS total_km FROM daily GROUP BY vehicle_id),
j AS (
    SELECT vehicle_id,
           COUNT(*) FILTER (WHERE return_date IS NOT NULL) AS closed_jobs,
           COUNT(*) FILTER (WHERE return_date IS NULL) AS open_jobs,
           SUM(CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2))) FILTER (WHERE return_date IS NOT NULL) AS total_costs
    FROM raw_maintenance_costs GROUP BY vehicle_id
),
d AS (SELECT vehicle_id, COUNT(DISTINCT "date") AS days_down FROM downtime GROUP BY vehicle_id)
SELECT v.vehicle_id, v.status, COALESCE(k.total_km, 0.0) AS total_km,
       CAST(COALESCE(j.closed_jobs, 0) AS BIGINT) AS closed_jobs,
       CAST(COALESCE(j.open_jobs, 0) AS BIGINT) AS open_jobs,
       CAST(COALESCE(j.total_costs, 0) AS DECIMAL(20,2)) AS total_costs,
       CAST(COALESCE(d.days_down, 0) AS BIGINT) AS days_down,
       CASE WHEN COALESCE(k.total_km, 0.0) > 0
            THEN CAST(COALESCE(j.total_costs, 0) AS DOUBLE) / k.total_km ELSE 0.0 END AS cost_per_km
FROM v LEFT JOIN k ON k.vehicle_id = v.vehicle_id
LEFT JOIN j ON j.vehicle_id = v.vehicle_id
LEFT JOIN d ON d.vehicle_id = v.vehicle_id

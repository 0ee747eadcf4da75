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

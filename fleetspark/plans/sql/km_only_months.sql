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
)
SELECT k.vehicle_id, k.period_start, k.total_km_driven
FROM monthly_km k
WHERE k.total_km_driven > 0
  AND k.vehicle_id IN (SELECT vehicle_id FROM raw_vehicles WHERE status = 'Active')
  AND NOT EXISTS (SELECT 1 FROM raw_maintenance_costs m
                  WHERE m.vehicle_id = k.vehicle_id AND m.return_date IS NOT NULL
                    AND m.entry_date IS NOT NULL
                    AND CAST(date_trunc('month', m.entry_date) AS DATE) = k.period_start)

WITH scored AS (
    SELECT event_id, vehicle_id, "timestamp", odometer_value, engine_status, speed,
           CAST("timestamp" AS DATE) AS "date",
           LAG(odometer_value) OVER (PARTITION BY vehicle_id
                                     ORDER BY "timestamp" ASC NULLS LAST, event_id,
                                              odometer_value ASC NULLS FIRST,
                                              speed ASC NULLS FIRST,
                                              engine_status ASC NULLS FIRST) AS prev
    FROM raw_telemetry
)
SELECT event_id, vehicle_id, "timestamp", odometer_value, prev AS prev_odometer_value,
       CASE WHEN engine_status AND prev IS NOT NULL AND odometer_value >= prev
            THEN odometer_value - prev ELSE 0.0 END AS km_driven
FROM scored

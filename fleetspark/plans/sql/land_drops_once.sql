SELECT event_id, vehicle_id, "timestamp", odometer_value, engine_status, speed, arrived_at, CAST("timestamp" AS DATE) AS event_date
FROM telemetry_drops
WHERE event_id NOT IN (SELECT event_id FROM raw_telemetry)
QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id
                           ORDER BY arrived_at, "timestamp" ASC NULLS LAST, vehicle_id ASC NULLS FIRST, odometer_value ASC NULLS FIRST,
                                    speed ASC NULLS FIRST, engine_status ASC NULLS FIRST) = 1

SELECT vehicle_id, "timestamp", CAST(COUNT(*) AS BIGINT) AS readings,
       CAST(COUNT(DISTINCT event_id) AS BIGINT) AS distinct_event_ids,
       COUNT(DISTINCT (odometer_value, engine_status, speed)) > 1 AS conflicting
FROM raw_telemetry WHERE "timestamp" IS NOT NULL
GROUP BY vehicle_id, "timestamp" HAVING COUNT(*) >= 2

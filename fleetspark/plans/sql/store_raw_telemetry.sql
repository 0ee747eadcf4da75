-- Raw telemetry as stored: every row, plus its event date.
SELECT event_id, vehicle_id, "timestamp", odometer_value, engine_status, speed,
       CAST("timestamp" AS DATE) AS event_date
FROM raw_telemetry

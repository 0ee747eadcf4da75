-- Every streamed reading row, repeats included, plus its event date.
SELECT event_id, vehicle_id, "timestamp", odometer_value, engine_status, speed,
       CAST("timestamp" AS DATE) AS event_date
FROM (SELECT * FROM raw_telemetry UNION ALL SELECT * FROM late_telemetry) AS readings

-- The telemetry drop typed, with the event date of each reading.
WITH typed AS (
    SELECT CAST(TRUNC(TRY_CAST(TRIM(event_id) AS DECIMAL(38,9))) AS BIGINT) AS event_id,
           CAST(TRUNC(TRY_CAST(TRIM(vehicle_id) AS DECIMAL(38,9))) AS BIGINT) AS vehicle_id,
           CASE WHEN regexp_full_match(TRIM("timestamp"), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') THEN TRY_CAST(TRIM("timestamp") AS TIMESTAMP) END AS ts,
           CASE WHEN regexp_full_match(TRIM(odometer_value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(TRIM(odometer_value) AS DOUBLE) END AS odometer_value,
           CASE LOWER(TRIM(engine_status)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END
               AS engine_status,
           CASE WHEN regexp_full_match(TRIM(speed), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(TRIM(speed) AS DOUBLE) END AS speed
    FROM telemetry_feed
)
SELECT event_id, vehicle_id, ts AS "timestamp", odometer_value, engine_status, speed,
       CAST(ts AS DATE) AS event_date
FROM typed

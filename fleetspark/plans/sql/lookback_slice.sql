-- Raw plus late readings dated inside the lookback window.
WITH bounds AS (
    SELECT CAST(COALESCE(MAX(CAST("timestamp" AS DATE)), DATE '2024-07-01') - 7 AS DATE) AS lo
    FROM raw_telemetry
),
readings AS (
    SELECT * FROM raw_telemetry UNION ALL SELECT * FROM late_telemetry
),
window_rows AS (
    SELECT r.* FROM readings r, bounds b
    WHERE CAST(r."timestamp" AS DATE) BETWEEN b.lo AND DATE '2024-07-01'
)
SELECT event_id, vehicle_id, "timestamp", odometer_value, engine_status, speed
FROM window_rows

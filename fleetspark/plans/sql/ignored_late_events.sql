-- Late readings outside the lookback window, with the reason and distance.
WITH bounds AS (
    SELECT CAST(COALESCE(MAX(CAST("timestamp" AS DATE)), DATE '2024-07-01') - 7 AS DATE) AS lo
    FROM raw_telemetry
),
dated AS (
    SELECT l.event_id, l.vehicle_id, l."timestamp", CAST(l."timestamp" AS DATE) AS d, b.lo
    FROM late_telemetry l, bounds b
)
SELECT event_id, vehicle_id, "timestamp",
       CASE WHEN d IS NULL THEN 'no_timestamp'
            WHEN d < lo THEN 'too_late'
            ELSE 'after_as_of' END AS reason,
       CAST(CASE WHEN d < lo THEN lo - d
                 WHEN d > DATE '2024-07-01' THEN d - DATE '2024-07-01' END AS BIGINT) AS lag_days
FROM dated
WHERE d IS NULL OR d < lo OR d > DATE '2024-07-01'

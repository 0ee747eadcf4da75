SELECT event_id, CAST(COUNT(*) AS BIGINT) AS occurrences,
       COUNT(DISTINCT (event_id, vehicle_id, "timestamp", odometer_value, engine_status, speed)) = 1 AS identical
FROM raw_telemetry
WHERE CAST("timestamp" AS DATE) BETWEEN DATE '2024-07-01' - 7 AND DATE '2024-07-01'
GROUP BY event_id HAVING COUNT(*) >= 2

-- Idling per vehicle-day: engine-on readings at speed 0, over all engine-on
-- readings of the day.
SELECT vehicle_id, CAST("timestamp" AS DATE) AS "date",
       CAST(COUNT(*) AS BIGINT) AS readings,
       CAST(COUNT(*) FILTER (WHERE engine_status) AS BIGINT) AS engine_on_readings,
       CAST(COUNT(*) FILTER (WHERE engine_status AND speed = 0) AS BIGINT) AS idle_readings,
       CASE WHEN COUNT(*) FILTER (WHERE engine_status) > 0
            THEN COUNT(*) FILTER (WHERE engine_status AND speed = 0)
                 / COUNT(*) FILTER (WHERE engine_status) END AS idle_share
FROM raw_telemetry
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2

-- June 2024 rebuilt from all readings (raw plus late); other dates as
-- built from raw telemetry.
WITH tagged AS (
    SELECT 'stored' AS src, * FROM raw_telemetry
    UNION ALL
    SELECT 'rebuild' AS src, * FROM raw_telemetry
    UNION ALL
    SELECT 'rebuild' AS src, * FROM late_telemetry
),
scored AS (
    SELECT src, event_id, vehicle_id, "timestamp", odometer_value, engine_status, speed,
           CAST("timestamp" AS DATE) AS "date",
           LAG(odometer_value) OVER (PARTITION BY src, vehicle_id
                                     ORDER BY "timestamp" ASC NULLS LAST, event_id,
                                              odometer_value ASC NULLS FIRST,
                                              speed ASC NULLS FIRST,
                                              engine_status ASC NULLS FIRST) AS prev
    FROM tagged
),
daily AS (
    SELECT src, vehicle_id, "date",
           CAST(SUM(CASE WHEN engine_status AND prev IS NOT NULL AND odometer_value >= prev
                         THEN odometer_value - prev ELSE 0.0 END) AS DOUBLE) AS total_km_driven,
           CAST(COUNT(*) AS BIGINT) AS total_events,
           AVG(speed) AS avg_speed,
           MAX(speed) AS max_speed,
           CAST(COUNT(*) FILTER (WHERE engine_status) AS BIGINT) AS engine_on_events
    FROM scored
    GROUP BY src, vehicle_id, "date"
)
SELECT vehicle_id, "date", total_km_driven, total_events, avg_speed, max_speed, engine_on_events FROM daily
WHERE src = 'stored' AND ("date" IS NULL OR "date" NOT BETWEEN DATE '2024-06-01' AND DATE '2024-06-30')
UNION ALL
SELECT vehicle_id, "date", total_km_driven, total_events, avg_speed, max_speed, engine_on_events FROM daily
WHERE src = 'rebuild' AND "date" BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'

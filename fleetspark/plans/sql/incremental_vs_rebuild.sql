-- Keys where the lookback result departs from a full rebuild.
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
),
tagged AS (
    SELECT 'stored' AS src, * FROM raw_telemetry
    UNION ALL
    SELECT 'batch' AS src, * FROM window_rows
    UNION ALL
    SELECT 'rebuild' AS src, * FROM readings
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
),
incremental AS (
    SELECT vehicle_id, "date", total_km_driven, total_events, avg_speed, max_speed, engine_on_events FROM daily s
    WHERE s.src = 'stored'
      AND NOT EXISTS (SELECT 1 FROM daily b
                      WHERE b.src = 'batch' AND b.vehicle_id = s.vehicle_id
                        AND b."date" IS NOT DISTINCT FROM s."date")
    UNION ALL
    SELECT vehicle_id, "date", total_km_driven, total_events, avg_speed, max_speed, engine_on_events FROM daily WHERE src = 'batch'
),
rebuild AS (SELECT * FROM daily WHERE src = 'rebuild')
SELECT COALESCE(i.vehicle_id, r.vehicle_id) AS vehicle_id,
       COALESCE(i."date", r."date") AS "date",
       i.total_km_driven AS incremental_km,
       r.total_km_driven AS rebuild_km,
       r.total_km_driven - i.total_km_driven AS difference
FROM incremental i
FULL OUTER JOIN rebuild r
  ON i.vehicle_id = r.vehicle_id AND i."date" IS NOT DISTINCT FROM r."date"
WHERE i.vehicle_id IS NULL OR r.vehicle_id IS NULL
   OR i.total_events <> r.total_events
   OR (i.total_km_driven IS DISTINCT FROM r.total_km_driven
       AND (i.total_km_driven IS NULL OR r.total_km_driven IS NULL
            OR ABS(i.total_km_driven - r.total_km_driven)
               > GREATEST(ABS(i.total_km_driven), ABS(r.total_km_driven)) * 1e-9))

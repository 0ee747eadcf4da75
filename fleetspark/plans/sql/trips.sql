WITH ordered AS (
    SELECT *, ROW_NUMBER() OVER w AS position,
           LAG(odometer_value) OVER w AS prev, LAG("timestamp") OVER w AS prev_time, LAG(engine_status) OVER w AS prev_engine
    FROM raw_telemetry
    WHERE "timestamp" IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id
                 ORDER BY "timestamp", event_id, odometer_value ASC NULLS FIRST, speed ASC NULLS FIRST,
                          engine_status ASC NULLS FIRST)
),
scored AS (
    SELECT *, CASE WHEN engine_status AND odometer_value >= prev THEN odometer_value - prev ELSE 0.0 END AS km_driven,
           engine_status AND NOT COALESCE(prev_engine AND "timestamp" - prev_time <= INTERVAL 5 MINUTE, FALSE) AS begins
    FROM ordered
),
numbered AS (
    SELECT *, COUNT(*) FILTER (WHERE begins) OVER (PARTITION BY vehicle_id ORDER BY position) AS trip
    FROM scored
)
SELECT vehicle_id, MIN("timestamp") AS trip_start, MAX("timestamp") AS trip_end, COUNT(*) AS readings,
       SUM(CASE WHEN begins THEN 0.0 ELSE km_driven END) AS km,
       SUM(CASE WHEN begins THEN km_driven ELSE 0.0 END) AS unseen_km
FROM numbered
WHERE engine_status
GROUP BY vehicle_id, trip

-- Vehicle-days crediting km faster than 200 km/h over the time since the
-- vehicle's previous reading, or with no time elapsed.
WITH ordered AS (
    SELECT vehicle_id, "timestamp", odometer_value, engine_status,
           CAST("timestamp" AS DATE) AS "date",
           LAG(odometer_value) OVER w AS prev_odometer,
           LAG("timestamp") OVER w AS prev_timestamp
    FROM raw_telemetry
    WINDOW w AS (PARTITION BY vehicle_id
                 ORDER BY "timestamp" ASC NULLS LAST, event_id,
                          odometer_value ASC NULLS FIRST,
                          speed ASC NULLS FIRST,
                          engine_status ASC NULLS FIRST)
),
scored AS (
    SELECT *,
           CASE WHEN engine_status AND prev_odometer IS NOT NULL AND odometer_value >= prev_odometer
                THEN odometer_value - prev_odometer ELSE 0.0 END AS km_driven,
           epoch_us("timestamp") - epoch_us(prev_timestamp) AS micros
    FROM ordered
),
flagged AS (
    SELECT *, km_driven > 0 AND (micros = 0 OR km_driven * 3.6e9 > 200.0 * micros) AS implausible
    FROM scored
)
SELECT vehicle_id, "date",
       SUM(km_driven) AS total_km_driven,
       CAST(COUNT(*) FILTER (WHERE implausible) AS BIGINT) AS implausible_readings,
       SUM(CASE WHEN implausible THEN km_driven ELSE 0.0 END) AS implausible_km
FROM flagged
GROUP BY 1, 2
HAVING COUNT(*) FILTER (WHERE implausible) > 0

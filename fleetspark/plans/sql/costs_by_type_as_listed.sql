WITH dates AS (
    SELECT export_date, ROW_NUMBER() OVER (ORDER BY export_date) AS nth, LEAD(export_date) OVER (ORDER BY export_date) AS next_export
    FROM (SELECT DISTINCT export_date FROM vehicle_exports)
),
listed AS (
    SELECT vehicle_id, plate, "type", status, nth, export_date, next_export
    FROM vehicle_exports JOIN dates USING (export_date)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY export_date, vehicle_id ORDER BY row_id DESC) = 1
),
runs AS (
    SELECT *, nth - ROW_NUMBER() OVER (PARTITION BY vehicle_id, plate, "type", status ORDER BY nth) AS run
    FROM listed
),
history AS (
    SELECT vehicle_id, plate, "type", status, MIN(export_date) AS valid_from,
           CASE WHEN MAX(nth) < (SELECT MAX(nth) FROM dates) THEN MAX(next_export) END AS valid_to
    FROM runs
    GROUP BY vehicle_id, plate, "type", status, run
),
scored AS (
    SELECT event_id, vehicle_id, "timestamp", odometer_value, engine_status, speed,
           CAST("timestamp" AS DATE) AS "date",
           LAG(odometer_value) OVER (PARTITION BY vehicle_id
                                     ORDER BY "timestamp" ASC NULLS LAST, event_id,
                                              odometer_value ASC NULLS FIRST,
                                              speed ASC NULLS FIRST,
                                              engine_status ASC NULLS FIRST) AS prev
    FROM raw_telemetry
),
km AS (
    SELECT *, CASE WHEN engine_status AND prev IS NOT NULL AND odometer_value >= prev
                   THEN odometer_value - prev ELSE 0.0 END AS km_driven
    FROM scored
),
daily AS (
    SELECT vehicle_id, "date",
           CAST(SUM(km_driven) AS DOUBLE) AS total_km_driven,
           CAST(COUNT(*) AS BIGINT) AS total_events,
           AVG(speed) AS avg_speed,
           MAX(speed) AS max_speed,
           CAST(COUNT(*) FILTER (WHERE engine_status) AS BIGINT) AS engine_on_events
    FROM km
    GROUP BY vehicle_id, "date"
),
monthly_km AS (
    SELECT vehicle_id, CAST(date_trunc('month', "date") AS DATE) AS period_start,
           SUM(total_km_driven) AS total_km_driven
    FROM daily
    GROUP BY 1, 2
),
costs AS (
    SELECT vehicle_id, CAST(date_trunc('month', entry_date) AS DATE) AS period_start,
           CAST(SUM(CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_costs
    FROM raw_maintenance_costs
    WHERE return_date IS NOT NULL
    GROUP BY 1, 2
),
months AS (
    SELECT CAST(m AS DATE) AS period_start
    FROM (SELECT UNNEST(generate_series(date_trunc('month', MIN(export_date)), TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS m
          FROM vehicle_exports)
)
SELECT m.period_start, h."type", COUNT(*) AS vehicles,
       CAST(COALESCE(SUM(c.total_costs), 0) AS DECIMAL(30,2)) AS total_costs,
       COALESCE(SUM(k.total_km_driven), 0.0) AS total_km_driven,
       CASE WHEN SUM(k.total_km_driven) > 0
            THEN CAST(COALESCE(SUM(c.total_costs), 0) AS DOUBLE) / SUM(k.total_km_driven) ELSE 0.0 END AS cost_per_km
FROM months m
JOIN history h ON h.status = 'Active' AND h.valid_from <= last_day(m.period_start)
              AND (h.valid_to IS NULL OR h.valid_to > last_day(m.period_start))
LEFT JOIN costs c ON c.vehicle_id = h.vehicle_id AND c.period_start = m.period_start
LEFT JOIN monthly_km k ON k.vehicle_id = h.vehicle_id AND k.period_start = m.period_start
GROUP BY m.period_start, h."type"

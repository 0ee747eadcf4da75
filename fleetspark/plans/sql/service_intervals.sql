WITH scored AS (
    SELECT vehicle_id, "timestamp", odometer_value, engine_status,
           LAG(odometer_value) OVER (PARTITION BY vehicle_id
                                     ORDER BY "timestamp" ASC NULLS LAST, event_id,
                                              odometer_value ASC NULLS FIRST,
                                              speed ASC NULLS FIRST,
                                              engine_status ASC NULLS FIRST) AS prev
    FROM raw_telemetry
),
km AS (
    SELECT vehicle_id, "timestamp",
           CASE WHEN engine_status AND prev IS NOT NULL AND odometer_value >= prev
                THEN odometer_value - prev ELSE 0.0 END AS km_driven
    FROM scored
),
visits AS (
    SELECT vehicle_id, entry_date, COUNT(DISTINCT maintenance_id) AS jobs,
           COALESCE(BOOL_OR(cost_type = 'Corretiva'), FALSE) AS corrective
    FROM raw_maintenance_costs
    WHERE CAST(entry_date AS DATE) <= DATE '2024-07-01'
    GROUP BY 1, 2
),
pairs AS (
    SELECT *, LAG(entry_date) OVER (PARTITION BY vehicle_id ORDER BY entry_date) AS prev_entry_date
    FROM visits
)
SELECT vehicle_id, entry_date, jobs, corrective, prev_entry_date,
       date_diff('day', CAST(prev_entry_date AS DATE), CAST(entry_date AS DATE)) AS days_since,
       CASE WHEN EXISTS (SELECT 1 FROM km WHERE km.vehicle_id = p.vehicle_id AND km."timestamp" <= p.prev_entry_date)
            THEN COALESCE((SELECT SUM(km_driven) FROM km
                           WHERE km.vehicle_id = p.vehicle_id AND km."timestamp" > p.prev_entry_date
                             AND km."timestamp" <= p.entry_date), 0.0) END AS km_since
FROM pairs p

WITH bounds AS (
    SELECT vehicle_id, maintenance_id, CAST(entry_date AS DATE) AS lo,
           LEAST(COALESCE(CAST(return_date AS DATE), DATE '2024-07-01'), DATE '2024-07-01',
                 CAST(entry_date AS DATE) + 999) AS hi
    FROM raw_maintenance_costs
),
downtime AS (
    SELECT vehicle_id, lo + CAST(i AS INTEGER) AS "date", false AS is_available, maintenance_id
    FROM (SELECT vehicle_id, maintenance_id, lo, unnest(range(0, datediff('day', lo, hi) + 1)) AS i
          FROM bounds WHERE lo IS NOT NULL AND hi >= lo) e
),
checked AS (
    SELECT p.probe_id, p.vehicle_id, p.check_date, COUNT(m.maintenance_id) = 0 AS check_available
    FROM availability_probes p
    LEFT JOIN raw_maintenance_costs m ON m.vehicle_id = p.vehicle_id AND CAST(p.check_date AS TIMESTAMP) BETWEEN m.entry_date
             AND COALESCE(m.return_date, TIMESTAMP '2024-07-01 00:00:00')
    GROUP BY p.probe_id, p.vehicle_id, p.check_date
),
looked AS (
    SELECT c.*, NOT EXISTS (SELECT 1 FROM downtime d
                            WHERE d.vehicle_id = c.vehicle_id AND d."date" = c.check_date) AS lookup_available
    FROM checked c
)
SELECT probe_id, vehicle_id, check_date, check_available, lookup_available
FROM looked WHERE check_available <> lookup_available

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
)
SELECT p.probe_id, p.vehicle_id, p.check_date
FROM availability_probes p
WHERE NOT EXISTS (SELECT 1 FROM downtime d WHERE d.vehicle_id = p.vehicle_id AND d."date" = p.check_date)

WITH b AS (
    SELECT maintenance_id, vehicle_id, CAST(entry_date AS DATE) AS lo,
           COALESCE(CAST(return_date AS DATE), DATE '2024-07-01') AS fin,
           LEAST(COALESCE(CAST(return_date AS DATE), DATE '2024-07-01'), DATE '2024-07-01') AS e
    FROM raw_maintenance_costs WHERE entry_date IS NOT NULL
)
SELECT maintenance_id, vehicle_id,
       CAST(datediff('day', lo, fin) AS BIGINT) AS days_in_workshop,
       CAST(GREATEST(datediff('day', lo, LEAST(e, lo + 999)) + 1, 0) AS BIGINT) AS downtime_rows,
       e > lo + 999 AS capped
FROM b

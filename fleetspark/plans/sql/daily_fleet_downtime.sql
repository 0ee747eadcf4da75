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
active AS (SELECT DISTINCT vehicle_id FROM raw_vehicles WHERE status = 'Active'),
down AS (SELECT DISTINCT d.vehicle_id, d."date" FROM downtime d JOIN active a ON a.vehicle_id = d.vehicle_id),
per_day AS (SELECT "date", COUNT(*) AS n FROM down GROUP BY "date"),
cal AS (
    SELECT CAST(unnest(generate_series((SELECT MIN("date") FROM down), DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS "date"
    WHERE (SELECT MIN("date") FROM down) IS NOT NULL
),
n_active AS (SELECT COUNT(*) AS n FROM active)
SELECT c."date", CAST(a.n AS BIGINT) AS active_vehicles,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS vehicles_down,
       CAST(a.n - COALESCE(p.n, 0) AS BIGINT) AS vehicles_available,
       CAST(a.n - COALESCE(p.n, 0) AS DOUBLE) / a.n * 100.0 AS availability_rate
FROM cal c CROSS JOIN n_active a LEFT JOIN per_day p ON p."date" = c."date"

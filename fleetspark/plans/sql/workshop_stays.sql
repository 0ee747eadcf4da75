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
days AS (SELECT DISTINCT vehicle_id, "date" FROM downtime),
islands AS (
    SELECT vehicle_id, "date",
           "date" - CAST(ROW_NUMBER() OVER (PARTITION BY vehicle_id ORDER BY "date") AS INTEGER) AS g
    FROM days
)
SELECT i.vehicle_id, MIN(i."date") AS stay_start, MAX(i."date") AS stay_end,
       CAST(COUNT(DISTINCT i."date") AS BIGINT) AS days,
       CAST(COUNT(DISTINCT d.maintenance_id) AS BIGINT) AS jobs
FROM islands i JOIN downtime d ON d.vehicle_id = i.vehicle_id AND d."date" = i."date"
GROUP BY i.vehicle_id, i.g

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
mdd AS (
    SELECT vehicle_id, CAST(date_trunc('month', "date") AS DATE) AS month_start,
           CAST(COUNT(DISTINCT "date") AS BIGINT) AS maintenance_days
    FROM downtime GROUP BY 1, 2
),
months AS (SELECT DISTINCT month_start FROM mdd),
availability AS (
    SELECT v.vehicle_id, v.plate, v."type", m.month_start AS period_start,
           last_day(m.month_start) AS period_end,
           CAST(day(last_day(m.month_start)) AS BIGINT) AS total_days,
           CAST(day(last_day(m.month_start)) - COALESCE(d.maintenance_days, 0) AS BIGINT) AS available_days,
           CAST(COALESCE(d.maintenance_days, 0) AS BIGINT) AS maintenance_days,
           CAST(day(last_day(m.month_start)) - COALESCE(d.maintenance_days, 0) AS DOUBLE)
               / day(last_day(m.month_start)) * 100 AS availability_rate
    FROM raw_vehicles v
    CROSS JOIN months m
    LEFT JOIN mdd d ON d.vehicle_id = v.vehicle_id AND d.month_start = m.month_start
    WHERE v.status = 'Active'
)
SELECT "type", period_start, AVG(availability_rate) AS avg_availability_rate,
       CAST(SUM(maintenance_days) AS BIGINT) AS maintenance_days,
       CAST(SUM(available_days) AS BIGINT) AS available_days,
       CAST(COUNT(DISTINCT vehicle_id) AS BIGINT) AS vehicle_count
FROM availability GROUP BY "type", period_start

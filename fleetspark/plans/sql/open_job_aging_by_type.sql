-- Workshop backlog by vehicle type and band of days open at the reference
-- date; a job counts under each distinct type its vehicle is listed with,
-- under a NULL type when the vehicle is not listed.
WITH jobs AS (
    SELECT vehicle_id,
           CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) AS amount,
           datediff('day', CAST(entry_date AS DATE), DATE '2024-07-01') AS days_open
    FROM raw_maintenance_costs
    WHERE return_date IS NULL
),
banded AS (
    SELECT *,
           CASE WHEN days_open IS NULL THEN 'undated'
                WHEN days_open < 0 THEN 'not yet entered'
                WHEN days_open <= 7 THEN '0-7'
                WHEN days_open <= 30 THEN '8-30'
                WHEN days_open <= 90 THEN '31-90'
                WHEN days_open <= 365 THEN '91-365'
                ELSE 'over 365' END AS age_band,
           CASE WHEN days_open IS NULL THEN 99
                WHEN days_open < 0 THEN 0
                WHEN days_open <= 7 THEN 1
                WHEN days_open <= 30 THEN 2
                WHEN days_open <= 90 THEN 3
                WHEN days_open <= 365 THEN 4
                ELSE 5 END AS band_order
    FROM jobs
)
SELECT t."type", b.age_band, b.band_order,
       CAST(COUNT(*) AS BIGINT) AS open_jobs,
       CAST(SUM(b.amount) AS DECIMAL(20,2)) AS open_amount,
       CAST(MAX(b.days_open) AS BIGINT) AS max_days_open
FROM banded b
LEFT JOIN (SELECT DISTINCT vehicle_id, "type" FROM raw_vehicles) t USING (vehicle_id)
GROUP BY 1, 2, 3

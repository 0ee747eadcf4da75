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
)
SELECT vehicle_id, plate, "type", status, MIN(export_date) AS valid_from,
       CASE WHEN MAX(nth) < (SELECT MAX(nth) FROM dates) THEN MAX(next_export) END AS valid_to
FROM runs
GROUP BY vehicle_id, plate, "type", status, run

WITH runs AS (
    SELECT CAST(UNNEST(generate_series(MIN(CAST(arrived_at AS DATE)), MAX(CAST(arrived_at AS DATE)),
                                       INTERVAL 1 DAY)) AS DATE) AS run
    FROM telemetry_drops
),
lookbacks AS (SELECT CAST(UNNEST(range(31)) AS INTEGER) AS lookback_days),
readings AS (
    SELECT vehicle_id, CAST("timestamp" AS DATE) AS day, CAST(arrived_at AS DATE) AS arrived, TRUE AS is_new
    FROM telemetry_drops
    UNION ALL
    SELECT vehicle_id, CAST("timestamp" AS DATE), DATE '0001-01-01', FALSE FROM raw_telemetry
),
counted AS (
    SELECT vehicle_id, day, arrived, is_new, COUNT(*) AS n FROM readings
    WHERE day <= (SELECT MAX(run) FROM runs) GROUP BY ALL
),
reads AS (
    SELECT lookback_days, vehicle_id, day, is_new, n,
           (SELECT COUNT(*) FROM runs WHERE arrived <= run AND day BETWEEN run - lookback_days AND run) AS times
    FROM counted CROSS JOIN lookbacks
)
SELECT lookback_days, CAST(SUM(n * times) AS BIGINT) AS readings_read,
       CAST(COALESCE(SUM(n) FILTER (WHERE is_new AND times = 0), 0) AS BIGINT) AS missed_readings,
       COUNT(DISTINCT (vehicle_id, day)) FILTER (WHERE is_new AND times = 0) AS missed_vehicle_days
FROM reads
GROUP BY lookback_days

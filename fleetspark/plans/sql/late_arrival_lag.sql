WITH arrived AS (
    SELECT CAST(arrived_at AS DATE) AS arrival_date,
           CAST(arrived_at AS DATE) - CAST("timestamp" AS DATE) AS lag
    FROM telemetry_drops
)
SELECT arrival_date, COUNT(*) AS readings, COUNT(*) FILTER (WHERE lag >= 1) AS late_readings,
       quantile_disc(lag, 0.5) FILTER (WHERE lag >= 1) AS median_lag_days,
       quantile_disc(lag, 0.95) FILTER (WHERE lag >= 1) AS p95_lag_days,
       MAX(lag) FILTER (WHERE lag >= 1) AS max_lag_days
FROM arrived
GROUP BY arrival_date

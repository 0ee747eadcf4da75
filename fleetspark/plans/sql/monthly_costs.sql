SELECT vehicle_id, CAST(date_trunc('month', entry_date) AS DATE) AS period_start,
       last_day(CAST(date_trunc('month', entry_date) AS DATE)) AS period_end,
       CAST(SUM(CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_costs
FROM raw_maintenance_costs WHERE return_date IS NOT NULL GROUP BY 1, 2

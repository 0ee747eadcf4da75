SELECT CAST(date_trunc('month', entry_date) AS DATE) AS period_start, cost_type,
       CAST(COUNT(*) AS BIGINT) AS jobs,
       CAST(COUNT(*) FILTER (WHERE return_date IS NOT NULL) AS BIGINT) AS closed_jobs,
       CAST(SUM(CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_costs,
       CAST(SUM(CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2))) FILTER (WHERE return_date IS NOT NULL) AS DECIMAL(20,2)) AS closed_costs
FROM raw_maintenance_costs WHERE entry_date IS NOT NULL
GROUP BY 1, 2

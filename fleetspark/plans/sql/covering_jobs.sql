SELECT p.probe_id, p.vehicle_id, p.check_date, m.maintenance_id, m.entry_date, m.return_date
FROM availability_probes p
JOIN raw_maintenance_costs m
  ON m.vehicle_id = p.vehicle_id AND CAST(p.check_date AS TIMESTAMP) BETWEEN m.entry_date
             AND COALESCE(m.return_date, TIMESTAMP '2024-07-01 00:00:00')

SELECT vehicle_id, plate, "type", status FROM raw_vehicles WHERE status = 'Active'

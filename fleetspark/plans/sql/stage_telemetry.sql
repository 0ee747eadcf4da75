SELECT event_id, vehicle_id, "timestamp", odometer_value, engine_status, speed FROM raw_telemetry

-- The vehicle drop typed: ids read as decimal numbers truncated toward
-- zero, text copied unchanged.
SELECT CAST(TRUNC(TRY_CAST(TRIM(vehicle_id) AS DECIMAL(38,9))) AS BIGINT) AS vehicle_id, plate, type, status
FROM vehicle_feed

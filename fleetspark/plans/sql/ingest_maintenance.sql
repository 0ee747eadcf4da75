-- The workshop-job drop typed; unreadable return dates read NULL.
SELECT CAST(TRUNC(TRY_CAST(TRIM(maintenance_id) AS DECIMAL(38,9))) AS BIGINT) AS maintenance_id,
       CAST(TRUNC(TRY_CAST(TRIM(vehicle_id) AS DECIMAL(38,9))) AS BIGINT) AS vehicle_id,
       cost_type,
       CASE WHEN regexp_full_match(TRIM(amount), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(TRIM(amount) AS DOUBLE) END AS amount,
       CASE WHEN regexp_full_match(TRIM(entry_date), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') THEN TRY_CAST(TRIM(entry_date) AS TIMESTAMP) END AS entry_date,
       CASE WHEN regexp_full_match(TRIM(return_date), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') THEN TRY_CAST(TRIM(return_date) AS TIMESTAMP) END AS return_date
FROM maintenance_feed

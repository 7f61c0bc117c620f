-- uses: pending_files_to_load, landing_schema_validation
-- Per pending order_items file: LOADED with its data lines, or LOAD_FAILED.
SELECT p.object_id,
       CASE WHEN coalesce(v.accepted, false) THEN 'LOADED' ELSE 'LOAD_FAILED' END AS status,
       CASE WHEN coalesce(v.accepted, false) THEN v.data_lines ELSE 0 END AS rows_loaded
FROM pending_files_to_load p LEFT JOIN landing_schema_validation v ON p.object_id = v.object_id
WHERE p.feed = 'order_items'

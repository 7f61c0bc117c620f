-- uses: notice_file_manifest
-- Announced files not shown as loaded; retry marks earlier failed loads.
SELECT m.feed, m.object_id, m.first_published,
       EXISTS (SELECT 1 FROM load_history h WHERE h.file_name = m.object_id AND h.status = 'LOAD_FAILED') AS retry
FROM notice_file_manifest m
WHERE NOT EXISTS (SELECT 1 FROM load_history h WHERE h.file_name = m.object_id
                  AND h.status IN ('LOADED', 'PARTIALLY_LOADED'))

-- uses: notice_file_manifest
-- Minutes from first notice to first successful load, per feed and UTC load day.
WITH loaded AS (
  SELECT file_name AS object_id, min(last_load_time) AS first_loaded FROM load_history
  WHERE status IN ('LOADED', 'PARTIALLY_LOADED') GROUP BY 1)
SELECT m.feed, CAST(timezone('UTC', l.first_loaded) AS DATE) AS load_day, count(*) AS files,
       avg((epoch_us(l.first_loaded) - epoch_us(m.first_published)) / 60000000) AS avg_latency_minutes,
       max((epoch_us(l.first_loaded) - epoch_us(m.first_published)) / 60000000) AS max_latency_minutes
FROM notice_file_manifest m JOIN loaded l ON m.object_id = l.object_id
GROUP BY 1, 2

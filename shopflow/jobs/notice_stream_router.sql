-- uses: notice_file_manifest
-- Routed notices reduce to the manifest: redeliveries change nothing.
SELECT * FROM notice_file_manifest

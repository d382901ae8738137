-- The 15 newest distinct log entries by log id.
SELECT DISTINCT log_id, entity_id, bucket_name, file_name, status, processed_at, workflow_run_id
FROM ingestion_log
WHERE log_id IN (SELECT DISTINCT log_id FROM ingestion_log ORDER BY log_id DESC LIMIT 15)

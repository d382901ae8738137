-- The log with copies of one append reduced to one row.
SELECT log_id, any_value(file_id) AS file_id, any_value(entity_id) AS entity_id, any_value(file_name) AS file_name,
       any_value(bucket_name) AS bucket_name, any_value(object_key) AS object_key, any_value(processed_at) AS processed_at,
       any_value(source) AS source, any_value(status) AS status, any_value(message) AS message,
       any_value(size_bytes) AS size_bytes, any_value(checksum_sha256) AS checksum_sha256,
       any_value(workflow_run_id) AS workflow_run_id, any_value(created_at) AS created_at,
       CAST(count(*) AS INTEGER) AS copies
FROM ingestion_log GROUP BY log_id

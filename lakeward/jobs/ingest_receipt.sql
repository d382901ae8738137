-- Per API run, the newest audit row its registration wrote.
WITH w AS (SELECT workflow_run_id, max(log_id) AS log_id FROM ingestion_log
           WHERE source = 'workflow:http-api' GROUP BY workflow_run_id)
SELECT DISTINCT r.run_id, l.log_id, l.file_id, l.status, l.processed_at
FROM ingest_runs r JOIN w ON w.workflow_run_id = r.run_tag
JOIN ingestion_log l ON l.log_id = w.log_id
WHERE r.path = 'api'

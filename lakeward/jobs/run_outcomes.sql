-- Per run: state and audit rows by status.
WITH d AS (SELECT DISTINCT * FROM ingestion_log),
     t AS (SELECT workflow_run_id, processed_at,
                  sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS succeeded,
                  sum(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS failed,
                  sum(CASE WHEN status = 'skipped' THEN 1 ELSE 0 END) AS skipped,
                  count(DISTINCT CASE WHEN status = 'success' THEN file_id END) AS files,
                  sum(CASE WHEN status = 'success' THEN size_bytes END) AS bytes
           FROM d GROUP BY workflow_run_id, processed_at)
SELECT r.run_id, r.path,
       CASE WHEN r.finished_at IS NOT NULL THEN 'finished'
            WHEN r.run_id IN (SELECT run_id FROM candidate_files) THEN 'pending' ELSE 'stopped' END AS state,
       CAST(coalesce(t.succeeded, 0) AS BIGINT) AS succeeded, CAST(coalesce(t.failed, 0) AS BIGINT) AS failed,
       CAST(coalesce(t.skipped, 0) AS BIGINT) AS skipped, CAST(coalesce(t.files, 0) AS BIGINT) AS files,
       CAST(coalesce(t.bytes, 0) AS BIGINT) AS bytes
FROM ingest_runs r LEFT JOIN t ON t.workflow_run_id = r.run_tag AND t.processed_at = r.clock_at

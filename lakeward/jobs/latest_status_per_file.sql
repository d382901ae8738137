-- The newest audit outcome of every catalogued file.
WITH d AS (SELECT DISTINCT * FROM ingestion_log WHERE file_id IS NOT NULL),
     ranked AS (SELECT file_id, status, processed_at, log_id,
                       row_number() OVER (PARTITION BY file_id ORDER BY processed_at DESC, log_id DESC) AS rn,
                       count(*) OVER (PARTITION BY file_id) AS events
                FROM d)
SELECT c.file_id, r.status, r.processed_at, r.log_id, coalesce(r.events, 0) AS events
FROM catalog_files c LEFT JOIN ranked r ON r.file_id = c.file_id AND r.rn = 1

-- updated_at after merging the latest candidate run at 2026-07-03 00:00 UTC.
WITH inc AS (SELECT * FROM candidate_files WHERE run_id = (SELECT max(run_id) FROM candidate_files)),
     ok AS (SELECT DISTINCT bucket_name, object_key FROM inc
            WHERE NOT EXISTS (SELECT 1 FROM inc GROUP BY bucket_name, object_key HAVING count(*) > 1))
SELECT c.file_id,
       CASE WHEN ok.object_key IS NOT NULL THEN TIMESTAMPTZ '2026-07-03 00:00:00+00' ELSE c.updated_at END AS updated_at,
       c.created_at
FROM catalog_files c LEFT JOIN ok ON ok.bucket_name = c.bucket_name AND ok.object_key = c.object_key

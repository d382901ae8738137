-- Files past their zone's retention as of 2026-07-03 00:00 UTC.
SELECT f.file_id, f.bucket_name, f.object_key, f.file_type, f.ingested_at,
       f.ingested_at + z.retention_days * INTERVAL 1 DAY AS expires_at
FROM catalog_files f
JOIN (SELECT DISTINCT bucket_name, file_type, retention_days FROM lake_zones WHERE retention_days IS NOT NULL) z
  ON z.bucket_name = f.bucket_name AND z.file_type = f.file_type
WHERE f.ingested_at + z.retention_days * INTERVAL 1 DAY <= TIMESTAMPTZ '2026-07-03 00:00:00+00'

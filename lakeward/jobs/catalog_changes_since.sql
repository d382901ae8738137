-- Catalog rows inserted or updated after 2026-04-01 00:00 UTC.
SELECT file_id, bucket_name, object_key,
       CASE WHEN created_at > TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'insert' ELSE 'update' END AS change,
       updated_at, size_bytes, checksum_sha256
FROM catalog_files WHERE updated_at > TIMESTAMPTZ '2026-04-01 00:00:00+00'

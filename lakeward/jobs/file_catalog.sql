-- The catalog joined to its entities, with the derived internal URL.
SELECT f.file_id, f.entity_id, e.name AS entity_name, e.primary_type, e.secondary_type,
       f.bucket_name, f.object_key, f.file_name, f.file_type, f.mime_type, f.size_bytes,
       f.checksum_sha256, 's3://' || f.bucket_name || '/' || f.object_key AS internal_url,
       f.source, f.ingested_at, f.created_at, f.updated_at
FROM catalog_files f JOIN entities e ON f.entity_id = e.entity_id

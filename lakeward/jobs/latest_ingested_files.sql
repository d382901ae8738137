-- The 15 most recently ingested files of the catalog joined to its entities.
SELECT CAST(rank AS INTEGER) AS rank, entity_id, entity_name, bucket_name, object_key,
       file_type, size_bytes, checksum_prefix, internal_url
FROM (
  SELECT row_number() OVER (ORDER BY f.ingested_at DESC, f.bucket_name, f.object_key, f.file_id) AS rank,
         f.entity_id, e.name AS entity_name, f.bucket_name, f.object_key, f.file_type,
         f.size_bytes, left(f.checksum_sha256, 12) AS checksum_prefix,
         's3://' || f.bucket_name || '/' || f.object_key AS internal_url
  FROM catalog_files f JOIN entities e ON f.entity_id = e.entity_id
) ranked
WHERE rank <= 15

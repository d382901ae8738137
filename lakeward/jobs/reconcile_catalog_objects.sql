-- Each catalogued file against the stored object at its location.
SELECT f.file_id, f.bucket_name, f.object_key,
       CASE WHEN o.object_key IS NULL THEN 'missing'
            WHEN f.size_bytes IS NOT NULL AND f.size_bytes <> octet_length(o.content) THEN 'size_mismatch'
            WHEN f.checksum_sha256 IS NOT NULL AND f.checksum_sha256 <> sha256(o.content) THEN 'checksum_mismatch'
            ELSE 'ok' END AS state,
       f.size_bytes AS stored_size, CAST(octet_length(o.content) AS BIGINT) AS actual_size,
       sha256(o.content) AS actual_checksum
FROM catalog_files f LEFT JOIN lake_objects o ON o.bucket_name = f.bucket_name AND o.object_key = f.object_key

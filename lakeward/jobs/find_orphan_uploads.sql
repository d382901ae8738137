-- Stored objects that no catalog row describes.
SELECT o.bucket_name, o.object_key,
       CASE WHEN ends_with(string_split(o.object_key, '/')[-1], '.part')
                 OR contains(string_split(o.object_key, '/')[-1], '_tmp') THEN 'temporary'
            WHEN EXISTS (SELECT 1 FROM candidate_files c WHERE c.bucket_name = o.bucket_name AND c.object_key = o.object_key) THEN 'pending'
            ELSE 'orphan' END AS kind,
       CAST(octet_length(o.content) AS BIGINT) AS size_bytes, o.modified_at
FROM lake_objects o
WHERE NOT EXISTS (SELECT 1 FROM catalog_files f WHERE f.bucket_name = o.bucket_name AND f.object_key = o.object_key)

-- Storage per zone and file type, catalogued and stored.
WITH o AS (SELECT bucket_name, object_key, CAST(octet_length(content) AS BIGINT) AS size FROM lake_objects),
     g AS (SELECT bucket_name, file_type FROM catalog_files UNION SELECT bucket_name, file_type FROM lake_zones),
     cat AS (SELECT bucket_name, file_type, count(*) AS n,
                    sum(CASE WHEN size_bytes >= 0 THEN size_bytes END) AS b
             FROM catalog_files GROUP BY bucket_name, file_type),
     named AS (SELECT k.bucket_name, k.file_type, sum(o.size) AS s
               FROM (SELECT DISTINCT bucket_name, file_type, object_key FROM catalog_files) k
               JOIN o ON o.bucket_name = k.bucket_name AND o.object_key = k.object_key
               GROUP BY k.bucket_name, k.file_type),
     loose AS (SELECT bucket_name, sum(size) AS s FROM o
               WHERE NOT EXISTS (SELECT 1 FROM catalog_files f WHERE f.bucket_name = o.bucket_name AND f.object_key = o.object_key)
               GROUP BY bucket_name)
SELECT g.bucket_name, g.file_type, CAST(coalesce(cat.n, 0) AS BIGINT) AS catalogued_files,
       CAST(coalesce(cat.b, 0) AS BIGINT) AS catalogued_bytes, CAST(coalesce(named.s, 0) AS BIGINT) AS stored_bytes
FROM g LEFT JOIN cat ON cat.bucket_name = g.bucket_name AND cat.file_type IS NOT DISTINCT FROM g.file_type
       LEFT JOIN named ON named.bucket_name = g.bucket_name AND named.file_type IS NOT DISTINCT FROM g.file_type
UNION ALL
SELECT b.bucket_name, NULL, 0, 0, CAST(coalesce(loose.s, 0) AS BIGINT)
FROM (SELECT DISTINCT bucket_name FROM o) b LEFT JOIN loose ON loose.bucket_name = b.bucket_name

-- Primary and unique key values that occur more than once.
SELECT 'entities' AS table_name, 'entity_id' AS key_name, CAST(entity_id AS VARCHAR) AS key_value, count(*) AS n
FROM entities GROUP BY entity_id HAVING count(*) > 1
UNION ALL
SELECT 'entities', 'name', name, count(*) FROM entities GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'catalog_files', 'file_id', file_id, count(*) FROM catalog_files GROUP BY file_id HAVING count(*) > 1
UNION ALL
SELECT 'catalog_files', 'bucket_name,object_key', bucket_name || '/' || object_key, count(*)
FROM catalog_files WHERE bucket_name IS NOT NULL AND object_key IS NOT NULL
GROUP BY bucket_name, object_key HAVING count(*) > 1
UNION ALL
SELECT 'ingestion_log', 'log_id', CAST(log_id AS VARCHAR), count(*) FROM ingestion_log GROUP BY log_id HAVING count(*) > 1

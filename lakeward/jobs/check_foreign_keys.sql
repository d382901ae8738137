-- References to entities or files that do not exist.
SELECT DISTINCT table_name, row_id, column_name, value FROM (
  SELECT 'catalog_files' AS table_name, file_id AS row_id, 'entity_id' AS column_name, CAST(entity_id AS VARCHAR) AS value
  FROM catalog_files WHERE entity_id IS NOT NULL AND entity_id NOT IN (SELECT entity_id FROM entities WHERE entity_id IS NOT NULL)
  UNION ALL
  SELECT 'candidate_files', CAST(candidate_id AS VARCHAR), 'entity_id', CAST(entity_id AS VARCHAR)
  FROM candidate_files WHERE entity_id IS NOT NULL AND entity_id NOT IN (SELECT entity_id FROM entities WHERE entity_id IS NOT NULL)
  UNION ALL
  SELECT 'ingestion_log', CAST(log_id AS VARCHAR), 'entity_id', CAST(entity_id AS VARCHAR)
  FROM ingestion_log WHERE entity_id IS NOT NULL AND entity_id NOT IN (SELECT entity_id FROM entities WHERE entity_id IS NOT NULL)
  UNION ALL
  SELECT 'ingestion_log', CAST(log_id AS VARCHAR), 'file_id', file_id
  FROM ingestion_log WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM catalog_files WHERE file_id IS NOT NULL)
) v

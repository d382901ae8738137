-- Required columns that are NULL, one row per table, row and column.
SELECT DISTINCT table_name, row_id, column_name FROM (
  SELECT 'catalog_files' AS table_name, CAST(file_id AS VARCHAR) AS row_id, 'file_id' AS column_name FROM catalog_files WHERE file_id IS NULL
  UNION ALL SELECT 'catalog_files' AS table_name, CAST(file_id AS VARCHAR) AS row_id, 'entity_id' AS column_name FROM catalog_files WHERE entity_id IS NULL
  UNION ALL SELECT 'catalog_files' AS table_name, CAST(file_id AS VARCHAR) AS row_id, 'bucket_name' AS column_name FROM catalog_files WHERE bucket_name IS NULL
  UNION ALL SELECT 'catalog_files' AS table_name, CAST(file_id AS VARCHAR) AS row_id, 'object_key' AS column_name FROM catalog_files WHERE object_key IS NULL
  UNION ALL SELECT 'catalog_files' AS table_name, CAST(file_id AS VARCHAR) AS row_id, 'file_name' AS column_name FROM catalog_files WHERE file_name IS NULL
  UNION ALL SELECT 'catalog_files' AS table_name, CAST(file_id AS VARCHAR) AS row_id, 'file_type' AS column_name FROM catalog_files WHERE file_type IS NULL
  UNION ALL SELECT 'catalog_files' AS table_name, CAST(file_id AS VARCHAR) AS row_id, 'source' AS column_name FROM catalog_files WHERE source IS NULL
  UNION ALL SELECT 'catalog_files' AS table_name, CAST(file_id AS VARCHAR) AS row_id, 'metadata_json' AS column_name FROM catalog_files WHERE metadata_json IS NULL
  UNION ALL SELECT 'catalog_files' AS table_name, CAST(file_id AS VARCHAR) AS row_id, 'ingested_at' AS column_name FROM catalog_files WHERE ingested_at IS NULL
  UNION ALL SELECT 'catalog_files' AS table_name, CAST(file_id AS VARCHAR) AS row_id, 'created_at' AS column_name FROM catalog_files WHERE created_at IS NULL
  UNION ALL SELECT 'catalog_files' AS table_name, CAST(file_id AS VARCHAR) AS row_id, 'updated_at' AS column_name FROM catalog_files WHERE updated_at IS NULL
  UNION ALL SELECT 'candidate_files' AS table_name, CAST(candidate_id AS VARCHAR) AS row_id, 'entity_id' AS column_name FROM candidate_files WHERE entity_id IS NULL
  UNION ALL SELECT 'candidate_files' AS table_name, CAST(candidate_id AS VARCHAR) AS row_id, 'bucket_name' AS column_name FROM candidate_files WHERE bucket_name IS NULL
  UNION ALL SELECT 'candidate_files' AS table_name, CAST(candidate_id AS VARCHAR) AS row_id, 'object_key' AS column_name FROM candidate_files WHERE object_key IS NULL
  UNION ALL SELECT 'candidate_files' AS table_name, CAST(candidate_id AS VARCHAR) AS row_id, 'file_name' AS column_name FROM candidate_files WHERE file_name IS NULL
  UNION ALL SELECT 'candidate_files' AS table_name, CAST(candidate_id AS VARCHAR) AS row_id, 'file_type' AS column_name FROM candidate_files WHERE file_type IS NULL
  UNION ALL SELECT 'candidate_files' AS table_name, CAST(candidate_id AS VARCHAR) AS row_id, 'source' AS column_name FROM candidate_files WHERE source IS NULL
  UNION ALL SELECT 'candidate_files' AS table_name, CAST(candidate_id AS VARCHAR) AS row_id, 'metadata_json' AS column_name FROM candidate_files WHERE metadata_json IS NULL
  UNION ALL SELECT 'ingestion_log' AS table_name, CAST(log_id AS VARCHAR) AS row_id, 'log_id' AS column_name FROM ingestion_log WHERE log_id IS NULL
  UNION ALL SELECT 'ingestion_log' AS table_name, CAST(log_id AS VARCHAR) AS row_id, 'file_name' AS column_name FROM ingestion_log WHERE file_name IS NULL
  UNION ALL SELECT 'ingestion_log' AS table_name, CAST(log_id AS VARCHAR) AS row_id, 'bucket_name' AS column_name FROM ingestion_log WHERE bucket_name IS NULL
  UNION ALL SELECT 'ingestion_log' AS table_name, CAST(log_id AS VARCHAR) AS row_id, 'object_key' AS column_name FROM ingestion_log WHERE object_key IS NULL
  UNION ALL SELECT 'ingestion_log' AS table_name, CAST(log_id AS VARCHAR) AS row_id, 'processed_at' AS column_name FROM ingestion_log WHERE processed_at IS NULL
  UNION ALL SELECT 'ingestion_log' AS table_name, CAST(log_id AS VARCHAR) AS row_id, 'source' AS column_name FROM ingestion_log WHERE source IS NULL
  UNION ALL SELECT 'ingestion_log' AS table_name, CAST(log_id AS VARCHAR) AS row_id, 'status' AS column_name FROM ingestion_log WHERE status IS NULL
  UNION ALL SELECT 'ingestion_log' AS table_name, CAST(log_id AS VARCHAR) AS row_id, 'created_at' AS column_name FROM ingestion_log WHERE created_at IS NULL
) v

-- Negative byte sizes.
SELECT DISTINCT table_name, row_id, size_bytes FROM (
  SELECT 'catalog_files' AS table_name, file_id AS row_id, size_bytes FROM catalog_files WHERE size_bytes < 0
  UNION ALL
  SELECT 'candidate_files', CAST(candidate_id AS VARCHAR), size_bytes FROM candidate_files WHERE size_bytes < 0
  UNION ALL
  SELECT 'ingestion_log', CAST(log_id AS VARCHAR), size_bytes FROM ingestion_log WHERE size_bytes < 0
) v

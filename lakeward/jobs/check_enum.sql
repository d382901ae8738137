-- File types and statuses outside their declared labels (exact match).
SELECT DISTINCT table_name, row_id, column_name, value FROM (
  SELECT 'catalog_files' AS table_name, file_id AS row_id, 'file_type' AS column_name, file_type AS value
  FROM catalog_files WHERE file_type IS NOT NULL AND file_type NOT IN ('raw_json','sprite','official_artwork','report_csv','error_log','other')
  UNION ALL
  SELECT 'candidate_files', CAST(candidate_id AS VARCHAR), 'file_type', file_type
  FROM candidate_files WHERE file_type IS NOT NULL AND file_type NOT IN ('raw_json','sprite','official_artwork','report_csv','error_log','other')
  UNION ALL
  SELECT 'ingestion_log', CAST(log_id AS VARCHAR), 'status', status
  FROM ingestion_log WHERE status IS NOT NULL AND status NOT IN ('success','failed','skipped')
) v

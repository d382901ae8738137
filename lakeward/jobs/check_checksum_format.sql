-- Checksums that are not exactly 64 lower-case hex digits.
SELECT DISTINCT table_name, row_id, checksum_sha256 FROM (
  SELECT 'catalog_files' AS table_name, file_id AS row_id, checksum_sha256 FROM catalog_files WHERE checksum_sha256 IS NOT NULL AND NOT regexp_full_match(checksum_sha256, '[0-9a-f]{64}')
  UNION ALL
  SELECT 'candidate_files', CAST(candidate_id AS VARCHAR), checksum_sha256 FROM candidate_files WHERE checksum_sha256 IS NOT NULL AND NOT regexp_full_match(checksum_sha256, '[0-9a-f]{64}')
  UNION ALL
  SELECT 'ingestion_log', CAST(log_id AS VARCHAR), checksum_sha256 FROM ingestion_log WHERE checksum_sha256 IS NOT NULL AND NOT regexp_full_match(checksum_sha256, '[0-9a-f]{64}')
) v

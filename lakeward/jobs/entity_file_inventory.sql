-- Per entity and file type: files, bytes and latest ingestion.
SELECT f.entity_id, e.name AS entity_name, f.file_type, count(*) AS files,
       CAST(coalesce(sum(CASE WHEN f.size_bytes >= 0 THEN f.size_bytes END), 0) AS BIGINT) AS bytes,
       max(f.ingested_at) AS last_ingested_at
FROM catalog_files f LEFT JOIN entities e ON e.entity_id = f.entity_id
GROUP BY f.entity_id, e.name, f.file_type

-- The audit message each file type calls for.
SELECT file_id, file_type,
       CASE file_type WHEN 'raw_json' THEN 'Raw JSON document stored in the raw zone'
                      WHEN 'sprite' THEN 'Generated badge stored in the image zone'
                      WHEN 'report_csv' THEN 'Run report stored in the report zone'
                      ELSE 'File stored' END AS message
FROM catalog_files

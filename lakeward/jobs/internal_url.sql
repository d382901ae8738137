-- The internal URL of every catalogued file.
SELECT file_id, 's3://' || bucket_name || '/' || object_key AS internal_url FROM catalog_files

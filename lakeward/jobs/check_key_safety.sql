-- Object keys that would escape or corrupt the lake layout.
SELECT DISTINCT table_name, bucket_name, object_key, reason FROM (
  SELECT 'catalog_files' AS table_name, bucket_name, object_key, CASE WHEN object_key = '' THEN 'empty'
              WHEN starts_with(object_key, '/') THEN 'absolute'
              WHEN list_contains(string_split(object_key, '/'), '') THEN 'empty_segment'
              WHEN list_contains(string_split(object_key, '/'), '.') OR list_contains(string_split(object_key, '/'), '..') THEN 'dot_segment' END AS reason FROM catalog_files
  UNION ALL
  SELECT 'candidate_files', bucket_name, object_key, CASE WHEN object_key = '' THEN 'empty'
              WHEN starts_with(object_key, '/') THEN 'absolute'
              WHEN list_contains(string_split(object_key, '/'), '') THEN 'empty_segment'
              WHEN list_contains(string_split(object_key, '/'), '.') OR list_contains(string_split(object_key, '/'), '..') THEN 'dot_segment' END FROM candidate_files
  UNION ALL
  SELECT 'lake_objects', bucket_name, object_key, CASE WHEN object_key = '' THEN 'empty'
              WHEN starts_with(object_key, '/') THEN 'absolute'
              WHEN list_contains(string_split(object_key, '/'), '') THEN 'empty_segment'
              WHEN list_contains(string_split(object_key, '/'), '.') OR list_contains(string_split(object_key, '/'), '..') THEN 'dot_segment' END FROM lake_objects
) v WHERE reason IS NOT NULL

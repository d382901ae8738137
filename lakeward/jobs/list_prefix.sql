-- Immediate children of every folder of every bucket.
WITH s AS (SELECT bucket_name, string_split(object_key, '/') AS segs,
                  CAST(octet_length(content) AS BIGINT) AS size FROM lake_objects),
     f AS (SELECT bucket_name, segs, size, unnest(range(0, len(segs))) AS pos FROM s),
     c AS (SELECT bucket_name, size,
                  CASE WHEN pos = 0 THEN '' ELSE array_to_string(list_slice(segs, 1, pos), '/') || '/' END AS prefix,
                  CASE WHEN pos < len(segs) - 1 THEN segs[pos + 1] || '/' ELSE segs[pos + 1] END AS name
           FROM f)
SELECT bucket_name, prefix, name, ends_with(name, '/') AS is_dir, count(*) AS objects,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS size_bytes
FROM c GROUP BY bucket_name, prefix, name

-- Every folder prefix of every bucket with its depth and key count.
WITH s AS (SELECT bucket_name, string_split(object_key, '/') AS segs FROM lake_objects),
     f AS (SELECT bucket_name, segs, unnest(range(1, len(segs))) AS depth FROM s WHERE len(segs) > 1)
SELECT bucket_name, array_to_string(list_slice(segs, 1, depth), '/') || '/' AS prefix,
       CAST(depth AS INTEGER) AS depth, count(*) AS objects
FROM f GROUP BY ALL

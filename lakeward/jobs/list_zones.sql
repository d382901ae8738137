-- Every zone, configured or holding objects, with its object count.
SELECT b.bucket_name, b.bucket_name IN (SELECT bucket_name FROM lake_zones) AS configured,
       (SELECT count(*) FROM lake_objects o WHERE o.bucket_name = b.bucket_name) AS objects
FROM (SELECT bucket_name FROM lake_zones UNION SELECT bucket_name FROM lake_objects) b

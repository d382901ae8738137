-- Stored objects with identical bytes and the size of their group.
WITH h AS (SELECT sha256(content) AS checksum_sha256, bucket_name, object_key,
                  CAST(octet_length(content) AS BIGINT) AS size_bytes FROM lake_objects),
     g AS (SELECT checksum_sha256, count(*) AS copies FROM h GROUP BY checksum_sha256 HAVING count(*) >= 2)
SELECT h.checksum_sha256, h.bucket_name, h.object_key, h.size_bytes, g.copies
FROM h JOIN g USING (checksum_sha256)

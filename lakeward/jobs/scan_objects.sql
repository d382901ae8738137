-- Inventory of the object store.
SELECT bucket_name, object_key, CAST(octet_length(content) AS BIGINT) AS size_bytes, sha256(content) AS checksum_sha256, modified_at FROM lake_objects

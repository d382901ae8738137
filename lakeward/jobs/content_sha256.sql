-- SHA-256 of every stored object's bytes.
SELECT bucket_name, object_key, sha256(content) AS checksum_sha256 FROM lake_objects

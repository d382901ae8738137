-- The first twelve characters of every catalogued checksum.
SELECT file_id, left(checksum_sha256, 12) AS checksum_prefix FROM catalog_files

-- Every file's ordered audit trail with checksum changes.
WITH d AS (SELECT DISTINCT * FROM ingestion_log),
     h AS (SELECT log_id, bucket_name, object_key, status, processed_at, checksum_sha256,
                  CAST(row_number() OVER w AS INTEGER) AS seq,
                  lag(checksum_sha256) OVER w AS prev_checksum
           FROM d WINDOW w AS (PARTITION BY bucket_name, object_key ORDER BY processed_at, log_id))
SELECT log_id, bucket_name, object_key, seq, status, processed_at, prev_checksum,
       CASE WHEN seq = 1 THEN false ELSE checksum_sha256 IS DISTINCT FROM prev_checksum END AS changed
FROM h

-- The 20 entities with the most audit rows, copies counted once.
WITH c AS (SELECT entity_id, count(DISTINCT log_id) AS est_rows FROM ingestion_log
           WHERE entity_id IS NOT NULL GROUP BY entity_id)
SELECT CAST(row_number() OVER (ORDER BY est_rows DESC, entity_id) AS INTEGER) AS rank, entity_id, est_rows
FROM c ORDER BY est_rows DESC, entity_id LIMIT 20

-- The entity table with only the missing ids added from their earliest update.
WITH first AS (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY received_at, update_id) AS rn
               FROM entity_updates WHERE entity_id NOT IN (SELECT entity_id FROM entities))
SELECT entity_id, name, generation, primary_type, secondary_type, created_at FROM entities
UNION ALL
SELECT entity_id, name, generation, primary_type, secondary_type, received_at FROM first WHERE rn = 1

-- Source and artwork URLs of every entity from the default bases.
SELECT entity_id, 'https://api.example.org/v2/entity/' || name AS source_url,
       'https://assets.example.org/artwork/' || CAST(entity_id AS VARCHAR) || '.png' AS artwork_url
FROM entities

SELECT c.id AS connection_id, 'source' AS role, c.source_id AS actor_id, c.tombstone
FROM connections c WHERE c.source_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM actors a WHERE a.id = c.source_id)
UNION ALL
SELECT c.id, 'destination', c.destination_id, c.tombstone
FROM connections c WHERE c.destination_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM actors a WHERE a.id = c.destination_id)

SELECT c.id AS connection_id, c.source_id, s.name AS source_name, s.id IS NOT NULL AS source_found,
       c.destination_id, d.name AS destination_name, d.id IS NOT NULL AS destination_found
FROM connections c
LEFT JOIN actors s ON s.id = c.source_id
LEFT JOIN actors d ON d.id = c.destination_id

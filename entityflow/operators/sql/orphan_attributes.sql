-- Attribute rows whose entity id has no entity row.
SELECT s.entity_id, s.attr, s.value FROM stored_stats s
WHERE NOT EXISTS (SELECT 1 FROM stored_entities e WHERE e.id = s.entity_id)

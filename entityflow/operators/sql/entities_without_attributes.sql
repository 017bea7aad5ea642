-- Entity rows without any attribute row.
SELECT e.id, e.name, e.tags FROM stored_entities e
WHERE NOT EXISTS (SELECT 1 FROM stored_stats s WHERE s.entity_id = e.id)

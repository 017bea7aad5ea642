-- Expected attribute names an entity has no row for.
SELECT e.id AS entity_id, x.attr
FROM stored_entities e
CROSS JOIN (VALUES ('hp'), ('attack'), ('defense'), ('special-attack'), ('special-defense'), ('speed')) x(attr)
WHERE NOT EXISTS (SELECT 1 FROM stored_stats s WHERE s.entity_id = e.id AND s.attr = x.attr)

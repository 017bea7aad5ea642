-- Every distinct stored entity id with every distinct stored attribute name.
SELECT e.entity_id, a.attr
FROM (SELECT DISTINCT id AS entity_id FROM stored_entities) e
CROSS JOIN (SELECT DISTINCT attr FROM stored_stats) a

-- Attribute total and row count per entity that has both an entity row and attribute rows.
SELECT e.id AS entity_id, e.name, e.tags,
       CAST(sum(s.value) AS BIGINT) AS total,
       count(*) AS attr_rows
FROM stored_entities e
JOIN stored_stats s ON e.id = s.entity_id
GROUP BY e.id, e.name, e.tags

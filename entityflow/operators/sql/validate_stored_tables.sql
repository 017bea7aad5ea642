-- Rows violating each storage rule the tables do not enforce.
SELECT 'duplicate_entity_id' AS "check",
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stored_entities GROUP BY id HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'duplicate_attribute_key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stored_stats GROUP BY entity_id, attr HAVING count(*) > 1))::BIGINT
UNION ALL
SELECT 'orphan_attribute',
       (SELECT count(*) FROM stored_stats s WHERE NOT EXISTS (SELECT 1 FROM stored_entities e WHERE e.id = s.entity_id))
UNION ALL
SELECT 'null_value', (SELECT count(*) FROM stored_stats WHERE value IS NULL)
UNION ALL
SELECT 'missing_name', (SELECT count(*) FROM stored_entities WHERE name IS NULL OR name = '')
UNION ALL
SELECT 'null_tags', (SELECT count(*) FROM stored_entities WHERE tags IS NULL)

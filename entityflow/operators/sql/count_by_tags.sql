-- Entities per exact tags string; null and '' are groups of their own.
SELECT tags, count(*) AS entity_count
FROM stored_entities
GROUP BY tags
ORDER BY entity_count DESC

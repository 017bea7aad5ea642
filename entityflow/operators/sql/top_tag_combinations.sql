-- Exact tags strings shared by the most entities, ties kept.
WITH counts AS (
    SELECT tags, count(*) AS entity_count FROM stored_entities GROUP BY tags
)
SELECT tags, entity_count FROM counts
WHERE entity_count = (SELECT max(entity_count) FROM counts)

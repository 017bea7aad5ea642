-- Distinct entities per normalised single tag.
WITH tokens AS (
    SELECT id, unnest(list_filter(list_transform(string_split(tags, '/'), lambda x: lower(trim(x))), lambda x: x <> '')) AS tag
    FROM stored_entities
    WHERE tags IS NOT NULL
)
SELECT tag, count(DISTINCT id) AS entity_count
FROM tokens
GROUP BY tag
ORDER BY entity_count DESC

-- Single tags with the most dominant entities, an entity once per distinct token; ties kept.
WITH labels AS (
    SELECT e.id, e.tags,
           max(CASE WHEN s.attr IN ('hp', 'defense') THEN s.value ELSE 0 END) = max(s.value) AS dominant
    FROM stored_entities e
    JOIN stored_stats s ON e.id = s.entity_id
    GROUP BY e.id, e.tags
),
tokens AS (
    SELECT id, unnest(list_filter(list_transform(string_split(tags, '/'), lambda x: lower(trim(x))), lambda x: x <> '')) AS tag
    FROM labels
    WHERE dominant AND tags IS NOT NULL
),
counts AS (
    SELECT tag, count(DISTINCT id) AS dominant_count FROM tokens GROUP BY tag
)
SELECT tag, dominant_count FROM counts
WHERE dominant_count = (SELECT max(dominant_count) FROM counts)

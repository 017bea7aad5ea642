-- Per single tag: participating entities and how many are dominant.
WITH labels AS (
    SELECT e.id, e.tags,
           coalesce(max(CASE WHEN s.attr IN ('hp', 'defense') THEN s.value ELSE 0 END) = max(s.value), false) AS dominant
    FROM stored_entities e
    JOIN stored_stats s ON e.id = s.entity_id
    GROUP BY e.id, e.tags
),
tokens AS (
    SELECT id, dominant,
           unnest(list_filter(list_transform(string_split(tags, '/'), lambda x: lower(trim(x))), lambda x: x <> '')) AS tag
    FROM labels
    WHERE tags IS NOT NULL
)
SELECT tag, count(DISTINCT id) AS entity_count, count(DISTINCT CASE WHEN dominant THEN id END) AS dominant_count
FROM tokens
GROUP BY tag

-- Per normalised single tag and expected attribute: entities with a value, mean, min and max.
WITH pairs AS (
    SELECT DISTINCT id AS entity_id,
           unnest(list_filter(list_transform(string_split(tags, '/'), lambda x: lower(trim(x))), lambda x: x <> '')) AS tag
    FROM stored_entities
    WHERE tags IS NOT NULL
)
SELECT p.tag, s.attr, count(*) AS entities, round(avg(s.value), 6) AS mean_value, min(s.value) AS min_value, max(s.value) AS max_value
FROM stored_stats s JOIN pairs p ON p.entity_id = s.entity_id
WHERE s.attr IN ('hp', 'attack', 'defense', 'special-attack', 'special-defense', 'speed') AND s.value IS NOT NULL
GROUP BY p.tag, s.attr

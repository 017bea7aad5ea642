-- Rank by attribute total within each normalised single tag; a repeated token competes twice.
WITH totals AS (
    SELECT e.id AS entity_id, e.name, e.tags, CAST(sum(s.value) AS BIGINT) AS total
    FROM stored_entities e
    JOIN stored_stats s ON e.id = s.entity_id
    GROUP BY e.id, e.name, e.tags
),
tokens AS (
    SELECT entity_id, name, total,
           unnest(list_filter(list_transform(string_split(tags, '/'), lambda x: lower(trim(x))), lambda x: x <> '')) AS tag
    FROM totals
    WHERE tags IS NOT NULL
)
SELECT entity_id, name, tag, total,
       CAST(rank() OVER (PARTITION BY tag ORDER BY total DESC NULLS LAST) AS BIGINT) AS rank_in_tag
FROM tokens

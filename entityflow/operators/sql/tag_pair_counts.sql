-- Entities that carry both tags, per unordered pair of different tags.
WITH tokens AS (
    SELECT DISTINCT id, lower(trim(piece, ' ')) AS tag
    FROM (SELECT id, unnest(string_split(tags, '/')) AS piece FROM stored_entities)
    WHERE trim(piece, ' ') <> ''
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.id) AS entity_count
FROM tokens a JOIN tokens b ON a.id = b.id AND a.tag < b.tag
GROUP BY ALL

-- Entities with all six attributes that no other carrier of the tag outclasses.
WITH complete AS (
    SELECT entity_id, map_from_entries(list((attr, value))) AS v, sum(value) AS total
    FROM stored_stats
    WHERE attr IN ('hp', 'attack', 'defense', 'special-attack', 'special-defense', 'speed') AND value IS NOT NULL
    GROUP BY entity_id HAVING count(*) = 6
),
carriers AS (
    SELECT DISTINCT lower(trim(piece, ' ')) AS tag, id, name, total,
           v['hp'] AS a, v['attack'] AS b, v['defense'] AS c, v['special-attack'] AS d, v['special-defense'] AS e, v['speed'] AS f
    FROM (SELECT id, name, unnest(string_split(tags, '/')) AS piece FROM stored_entities) JOIN complete ON id = entity_id
    WHERE trim(piece, ' ') <> ''
)
SELECT tag, id AS entity_id, name, CAST(total AS BIGINT) AS total
FROM carriers x
WHERE NOT EXISTS (
    SELECT 1 FROM carriers y
    WHERE y.tag = x.tag AND y.a >= x.a AND y.b >= x.b AND y.c >= x.c AND y.d >= x.d AND y.e >= x.e AND y.f >= x.f AND y.total > x.total
)

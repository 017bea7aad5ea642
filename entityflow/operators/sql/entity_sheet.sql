-- One wide row per stored entity.
WITH facts AS (
    SELECT entity_id,
           max(value) FILTER (WHERE attr = 'hp') AS hp, max(value) FILTER (WHERE attr = 'attack') AS attack,
           max(value) FILTER (WHERE attr = 'defense') AS defense,
           max(value) FILTER (WHERE attr = 'special-attack') AS special_attack,
           max(value) FILTER (WHERE attr = 'special-defense') AS special_defense,
           max(value) FILTER (WHERE attr = 'speed') AS speed,
           list(struct_pack(k := attr, v := value)) FILTER (
               WHERE attr NOT IN ('hp', 'attack', 'defense', 'special-attack', 'special-defense', 'speed')) AS others,
           CAST(sum(value) AS BIGINT) AS total,
           coalesce(max(CASE WHEN attr IN ('hp', 'defense') THEN value ELSE 0 END) = max(value), false) AS dominant
    FROM stored_stats GROUP BY entity_id
)
SELECT e.id, e.name, e.tags,
       coalesce(list_filter(list_transform(string_split(e.tags, '/'), lambda p: lower(trim(p, ' '))), lambda t: t <> ''), []) AS tag_list,
       hp, attack, defense, special_attack, special_defense, speed,
       CASE WHEN others IS NULL THEN MAP {} ELSE map_from_entries(others) END AS other_attrs,
       total, CASE WHEN f.entity_id IS NOT NULL THEN CASE WHEN dominant THEN 'tanky' ELSE 'not_tanky' END END AS label
FROM stored_entities e LEFT JOIN facts f ON f.entity_id = e.id

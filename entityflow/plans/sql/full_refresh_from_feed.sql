-- Both tables rebuilt from the feed's latest records, described per id.
WITH latest AS (
    SELECT * FROM record_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
incoming AS (
    SELECT id AS entity_id, e.key AS attr, e.value AS value
    FROM (SELECT id, unnest(map_entries(attrs)) AS e FROM latest)
),
new_e AS (SELECT id, name, tags FROM latest),
new_a AS (SELECT entity_id, attr, value FROM incoming),
amap AS (
    SELECT entity_id, map_from_entries(list(struct_pack(k := attr, v := value))) AS attrs
    FROM new_a GROUP BY entity_id
)
SELECT coalesce(e.id, a.entity_id) AS id, e.name, e.tags, e.id IS NOT NULL AS in_entities,
       CASE WHEN a.attrs IS NULL THEN MAP {} ELSE a.attrs END AS attrs
FROM new_e e FULL OUTER JOIN amap a ON e.id = a.entity_id

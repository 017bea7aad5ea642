-- added / changed / unchanged for every fed id against the stored tables.
WITH latest AS (
    SELECT * FROM record_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
incoming AS (
    SELECT id AS entity_id, e.key AS attr, e.value AS value
    FROM (SELECT id, unnest(map_entries(attrs)) AS e FROM latest)
),
stored_n AS (SELECT entity_id, count(*) AS n FROM stored_stats GROUP BY entity_id),
matched AS (
    SELECT s.entity_id, count(*) AS m
    FROM stored_stats s JOIN incoming i ON i.entity_id = s.entity_id AND i.attr = s.attr AND i.value = s.value
    GROUP BY s.entity_id
)
SELECT l.id,
       CASE WHEN e.id IS NULL THEN 'added'
            WHEN coalesce(e.name = l.name, false) AND coalesce(e.tags = l.tags, false)
                 AND coalesce(sn.n, 0) = cardinality(l.attrs) AND coalesce(m.m, 0) = cardinality(l.attrs)
            THEN 'unchanged'
            ELSE 'changed' END AS change
FROM latest l
LEFT JOIN stored_entities e ON e.id = l.id
LEFT JOIN stored_n sn ON sn.entity_id = l.id
LEFT JOIN matched m ON m.entity_id = l.id

-- Stored attribute rows not replaced by an incoming key, plus every incoming entry.
WITH latest AS (
    SELECT * FROM record_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
incoming AS (
    SELECT id AS entity_id, e.key AS attr, e.value AS value
    FROM (SELECT id, unnest(map_entries(attrs)) AS e FROM latest)
)
SELECT s.entity_id, s.attr, s.value FROM stored_stats s
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.entity_id = s.entity_id AND i.attr = s.attr)
UNION ALL
SELECT entity_id, attr, value FROM incoming

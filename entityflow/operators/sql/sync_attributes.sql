-- Stored rows of ids not fed, plus the latest attributes of every fed id.
WITH latest AS (
    SELECT * FROM record_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
incoming AS (
    SELECT id AS entity_id, e.key AS attr, e.value AS value
    FROM (SELECT id, unnest(map_entries(attrs)) AS e FROM latest)
)
SELECT entity_id, attr, value FROM stored_stats WHERE entity_id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT entity_id, attr, value FROM incoming

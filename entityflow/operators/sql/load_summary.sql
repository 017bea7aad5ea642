-- Records, attribute rows submitted, stale keys deleted and id range of one sync.
WITH latest AS (
    SELECT * FROM record_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
incoming AS (
    SELECT id AS entity_id, e.key AS attr, e.value AS value
    FROM (SELECT id, unnest(map_entries(attrs)) AS e FROM latest)
),
stale AS (
    SELECT s.entity_id, s.attr FROM stored_stats s
    WHERE s.entity_id IN (SELECT id FROM latest)
      AND NOT EXISTS (SELECT 1 FROM incoming i WHERE i.entity_id = s.entity_id AND i.attr = s.attr)
)
SELECT (SELECT count(*) FROM latest) AS records,
       (SELECT count(*) FROM incoming) AS attribute_rows,
       (SELECT count(*) FROM stale) AS deleted_attributes,
       (SELECT min(id) FROM latest) AS min_id,
       (SELECT max(id) FROM latest) AS max_id

-- Stored entity rows of ids not fed, plus the latest record of every fed id.
WITH latest AS (
    SELECT * FROM record_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT id, name, tags FROM stored_entities WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id, name, tags FROM latest

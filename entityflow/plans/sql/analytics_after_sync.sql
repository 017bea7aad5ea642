-- Row counts of the six report queries on the tables an incremental sync of the feed produces.
WITH latest AS (
    SELECT * FROM record_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
incoming AS (
    SELECT id AS entity_id, x.key AS attr, x.value AS value
    FROM (SELECT id, unnest(map_entries(attrs)) AS x FROM latest)
),
e AS (
    SELECT id, name, tags FROM stored_entities WHERE id NOT IN (SELECT id FROM latest)
    UNION ALL SELECT id, name, tags FROM latest
),
s AS (
    SELECT entity_id, attr, value FROM stored_stats WHERE entity_id NOT IN (SELECT id FROM latest)
    UNION ALL SELECT entity_id, attr, value FROM incoming
),
totals AS (
    SELECT e.id, e.tags, sum(s.value) AS total FROM e JOIN s ON e.id = s.entity_id GROUP BY e.id, e.tags
),
labels AS (
    SELECT e.id, e.tags,
           max(CASE WHEN s.attr IN ('hp', 'defense') THEN s.value ELSE 0 END) = max(s.value) AS dominant
    FROM e JOIN s ON e.id = s.entity_id GROUP BY e.id, e.tags
),
dom AS (SELECT tags, count(*) AS c FROM labels WHERE dominant GROUP BY tags)
SELECT 'count_by_tags' AS query, (SELECT count(*) FROM (SELECT tags FROM e GROUP BY tags)) AS row_count
UNION ALL SELECT 'count_by_tag', (SELECT count(*) FROM (SELECT DISTINCT unnest(list_filter(list_transform(string_split(tags, '/'), lambda x: lower(trim(x))), lambda x: x <> '')) FROM e WHERE tags IS NOT NULL))
UNION ALL SELECT 'rank_by_tags', (SELECT count(*) FROM totals)
UNION ALL SELECT 'rank_by_tag', (SELECT count(*) FROM (SELECT unnest(list_filter(list_transform(string_split(tags, '/'), lambda x: lower(trim(x))), lambda x: x <> '')) FROM totals WHERE tags IS NOT NULL))
UNION ALL SELECT 'label_dominant', (SELECT count(*) FROM labels)
UNION ALL SELECT 'top_dominant_groups', (SELECT count(*) FROM dom WHERE c = (SELECT max(c) FROM dom))

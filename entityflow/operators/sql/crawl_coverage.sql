-- Links followed, links with documents and records, per crawl level.
WITH cur AS (
    SELECT url, stage, status, fetch_id, fetched_at,
           CASE WHEN coalesce(json_valid(body), false) THEN body END AS body,
           coalesce(status BETWEEN 200 AND 299 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS has_document
    FROM fetch_log
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
groups AS (
    SELECT d.url AS index_url, CAST(i AS INTEGER) AS position,
           json_extract_string(d.body, '$.results[' || i || '].name') AS name,
           json_extract_string(d.body, '$.results[' || i || '].url') AS group_url
    FROM (SELECT url, body FROM cur
          WHERE has_document AND url IN (SELECT url FROM fetch_log WHERE stage = 'index')
            AND json_type(body, '$.results') = 'ARRAY') d,
         range(CAST(json_array_length(d.body, '$.results') AS BIGINT)) r(i)
),
valid_groups AS (
    SELECT url, body FROM cur
    WHERE has_document AND json_type(body, '$.members') = 'ARRAY'
      AND NOT EXISTS (
          SELECT 1 FROM range(CAST(json_array_length(body, '$.members') AS BIGINT)) r(i)
          WHERE json_extract_string(body, '$.members[' || i || '].url') IS NULL)
),
members AS (
    SELECT g.group_url, CAST(i AS INTEGER) AS position,
           json_extract_string(v.body, '$.members[' || i || '].url') AS member_url
    FROM groups g JOIN valid_groups v ON v.url = g.group_url,
         range(CAST(json_array_length(v.body, '$.members') AS BIGINT)) r(i)
    WHERE g.name IN ('group-i')
),
defaults AS (
    SELECT c.url AS member_url,
           json_extract_string(c.body, '$.variants[' || min(i) || '].entity.url') AS detail_url
    FROM cur c, range(CAST(json_array_length(c.body, '$.variants') AS BIGINT)) r(i)
    WHERE c.has_document AND json_type(c.body, '$.variants') = 'ARRAY'
      AND json_type(c.body, '$.variants[' || i || '].is_default') = 'BOOLEAN'
      AND json_extract_string(c.body, '$.variants[' || i || '].is_default') = 'true'
    GROUP BY c.url, c.body
),
resolved AS (
    SELECT m.group_url, m.position, m.member_url, d.detail_url
    FROM members m JOIN defaults d ON d.member_url = m.member_url
    WHERE d.detail_url IS NOT NULL
),
docs AS (SELECT url, body FROM cur WHERE has_document AND url IN (SELECT detail_url FROM resolved)),
bad AS (
    SELECT url,
           json_type(body, '$.stats') = 'NULL' OR (json_type(body, '$.stats') IS NOT NULL AND json_type(body, '$.stats') <> 'ARRAY')
           OR EXISTS (SELECT 1 FROM range(CAST(coalesce(json_array_length(body, '$.stats'), 0) AS BIGINT)) r(i)
                      WHERE json_type(body, '$.stats[' || i || ']') <> 'OBJECT'
                         OR coalesce(json_type(body, '$.stats[' || i || '].stat') NOT IN ('OBJECT'), false)) AS bad_stats,
           json_type(body, '$.types') = 'NULL' OR (json_type(body, '$.types') IS NOT NULL AND json_type(body, '$.types') <> 'ARRAY')
           OR EXISTS (SELECT 1 FROM range(CAST(coalesce(json_array_length(body, '$.types'), 0) AS BIGINT)) r(i)
                      WHERE json_type(body, '$.types[' || i || ']') <> 'OBJECT'
                         OR coalesce(json_type(body, '$.types[' || i || '].type') NOT IN ('OBJECT'), false)) AS bad_types,
           coalesce(CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) END, 0) = 0 AS bad_id,
           coalesce(json_extract_string(body, '$.name'), '') = '' AS bad_name
    FROM docs
),
judged AS (
    SELECT url, CASE WHEN bad_stats THEN 'bad_stats' WHEN bad_types THEN 'bad_types'
                     WHEN bad_id THEN 'bad_id' WHEN bad_name THEN 'bad_name' END AS reason
    FROM bad
),
stat_rows AS (
    SELECT d.url, i,
           json_extract_string(d.body, '$.stats[' || i || '].stat.name') AS k,
           TRY_CAST(json_extract_string(d.body, '$.stats[' || i || '].base_stat') AS BIGINT) AS v
    FROM docs d, range(CAST(coalesce(json_array_length(d.body, '$.stats'), 0) AS BIGINT)) r(i)
),
last_stats AS (
    SELECT url, k, v FROM stat_rows WHERE k IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, k ORDER BY i DESC) = 1
),
maps AS (
    SELECT url, map_from_entries(list(struct_pack(k := k, v := v))) AS attrs
    FROM last_stats WHERE v IS NOT NULL GROUP BY url
),
type_names AS (
    SELECT d.url, string_agg(json_extract_string(d.body, '$.types[' || i || '].type.name'), '/' ORDER BY i) AS tags
    FROM docs d, range(CAST(coalesce(json_array_length(d.body, '$.types'), 0) AS BIGINT)) r(i)
    WHERE coalesce(json_extract_string(d.body, '$.types[' || i || '].type.name'), '') <> ''
    GROUP BY d.url
),
records AS (
    SELECT d.url, TRY_CAST(json_extract_string(d.body, '$.id') AS BIGINT) AS id,
           json_extract_string(d.body, '$.name') AS name,
           coalesce(t.tags, '') AS tags,
           CASE WHEN m.attrs IS NULL THEN MAP {} ELSE m.attrs END AS attrs
    FROM docs d JOIN judged j ON j.url = d.url AND j.reason IS NULL
    LEFT JOIN type_names t ON t.url = d.url
    LEFT JOIN maps m ON m.url = d.url
),
crawled AS (
    SELECT r.group_url, r.position, r.member_url, r.detail_url, c.id, c.name, c.tags, c.attrs
    FROM resolved r JOIN records c ON c.url = r.detail_url
),
idx AS (SELECT DISTINCT url FROM fetch_log WHERE stage = 'index'),
lvl AS (
    SELECT 'index' AS level, url FROM idx
    UNION ALL SELECT 'group', group_url FROM groups WHERE name IN ('group-i') AND group_url IS NOT NULL
    UNION ALL SELECT 'member', member_url FROM members
    UNION ALL SELECT 'detail', detail_url FROM resolved
)
SELECT l.level, count(*) AS links, count(*) FILTER (WHERE coalesce(c.has_document, false)) AS documents,
       CASE WHEN l.level = 'detail' THEN (SELECT count(*) FROM crawled) END AS records
FROM lvl l LEFT JOIN cur c ON c.url = l.url
GROUP BY l.level

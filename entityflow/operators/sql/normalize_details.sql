-- Validated records of every detail document: id, name, joined tags, last-wins attribute map.
WITH cur AS (
    SELECT url, stage, status, fetch_id, fetched_at,
           CASE WHEN coalesce(json_valid(body), false) THEN body END AS body,
           coalesce(status BETWEEN 200 AND 299 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS has_document
    FROM fetch_log
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
docs AS (SELECT url, body FROM cur WHERE has_document AND stage = 'detail'),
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
)
SELECT url, id, name, tags, attrs FROM records

-- Member links of every allowed group whose members all have a url.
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
)
SELECT group_url, position, member_url FROM members

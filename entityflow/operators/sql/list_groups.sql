-- Allow-listed entries of the results array of every index document.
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
)
SELECT index_url, position, name, group_url FROM groups WHERE name IN ('group-i')

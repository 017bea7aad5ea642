-- Urls whose current response gives no document, per stage and reason.
WITH cur AS (
    SELECT url, stage, status, fetch_id, fetched_at,
           CASE WHEN coalesce(json_valid(body), false) THEN body END AS body,
           coalesce(status BETWEEN 200 AND 299 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS has_document
    FROM fetch_log
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT stage,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error'
            ELSE 'bad_body' END AS reason,
       count(*) AS url_count
FROM cur WHERE NOT has_document
GROUP BY ALL

-- Throttled requests per UTC day, with the waits asked for and the next tries.
WITH waits AS (
    SELECT *, list_filter(headers, lambda h: lower(h.name) = 'retry-after')[1].value AS asked FROM fetch_attempts
),
limited AS (
    SELECT w.fetch_id, w.sent_at, coalesce(w.duration_ms, 0) AS ms,
           CASE WHEN regexp_full_match(asked, '[0-9]{1,6}') THEN CAST(asked AS BIGINT) ELSE 0 END AS wait,
           (SELECT arg_min(n.sent_at, n.attempt) FROM fetch_attempts n WHERE n.fetch_id = w.fetch_id AND n.attempt > w.attempt) AS next_at
    FROM waits w WHERE status = 429
),
ends AS (SELECT fetch_id, max(attempt) AS attempt FROM fetch_attempts GROUP BY fetch_id),
good AS (SELECT fetch_id FROM ends JOIN fetch_attempts USING (fetch_id, attempt) WHERE status BETWEEN 200 AND 299)
SELECT CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS limited, count(next_at) AS retried,
       count(*) FILTER (WHERE epoch_us(next_at) < epoch_us(sent_at) + ms * 1000 + wait * 1000000) AS early,
       count(*) FILTER (WHERE fetch_id IN (SELECT fetch_id FROM good)) AS recovered, max(wait) AS longest_wait
FROM limited GROUP BY day

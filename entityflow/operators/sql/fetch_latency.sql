-- Exact percentiles of the answer times per stage and UTC day.
WITH timed AS (
    SELECT f.stage, CAST(a.sent_at AT TIME ZONE 'UTC' AS DATE) AS day, a.duration_ms
    FROM fetch_attempts a JOIN (SELECT DISTINCT fetch_id, stage FROM fetch_log) f USING (fetch_id)
)
SELECT stage, day, count(*) AS attempts, count(duration_ms) AS timed,
       quantile_disc(duration_ms, 0.5) AS p50_ms, quantile_disc(duration_ms, 0.95) AS p95_ms, max(duration_ms) AS max_ms
FROM timed GROUP BY stage, day

-- Distinct fetches per hour of fetch time, stage and status.
SELECT date_trunc('hour', fetched_at) AS hour, stage, status, count(DISTINCT fetch_id) AS fetches
FROM fetch_log
GROUP BY ALL

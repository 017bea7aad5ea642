-- One row per distinct fetch (copies are identical rows).
SELECT DISTINCT fetch_id, url, stage, status, body, error, fetched_at, landed_at FROM fetch_log

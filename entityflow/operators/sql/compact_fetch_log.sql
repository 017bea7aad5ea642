-- Of each url's consecutive equal answers, the first and the last fetch.
WITH once AS (SELECT * FROM fetch_log QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1),
answers AS (SELECT *, struct_pack(a := stage, b := status, c := body, d := error) AS answer FROM once)
SELECT fetch_id, url, stage, status, body, error, fetched_at, landed_at
FROM answers
WINDOW by_time AS (PARTITION BY url ORDER BY fetched_at, fetch_id)
QUALIFY lag(answer) OVER by_time IS DISTINCT FROM answer OR lead(answer) OVER by_time IS DISTINCT FROM answer

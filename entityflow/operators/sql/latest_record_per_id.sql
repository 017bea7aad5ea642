-- The latest whole record (largest seq) of every id in the feed.
WITH latest AS (
    SELECT * FROM record_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT seq, loaded_at, id, name, tags, attrs FROM latest

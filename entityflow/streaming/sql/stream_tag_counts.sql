-- Distinct ids whose latest record carries each normalised tag.
WITH latest AS (
    SELECT * FROM record_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
tokens AS (
    SELECT id, unnest(list_filter(list_transform(string_split(tags, '/'), lambda x: lower(trim(x))), lambda x: x <> '')) AS tag
    FROM latest
)
SELECT tag, count(DISTINCT id) AS entity_count FROM tokens GROUP BY tag

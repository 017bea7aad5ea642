-- Normalised tokens with their 0-based position among all pieces of the split.
WITH pieces AS (
    SELECT id, string_split(tags, '/') AS parts
    FROM stored_entities
    WHERE tags IS NOT NULL
),
numbered AS (
    SELECT id, CAST(i - 1 AS INTEGER) AS position, lower(trim(parts[i])) AS tag
    FROM pieces, range(1, len(parts) + 1) AS r(i)
)
SELECT id, position, tag FROM numbered WHERE tag <> ''

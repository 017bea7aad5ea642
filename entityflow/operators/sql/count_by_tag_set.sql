-- Entities per normalised tag set: distinct tokens, sorted, joined by '/'; no tokens gives ''.
WITH sets AS (
    SELECT id,
           coalesce(array_to_string(list_sort(list_distinct(
               list_filter(list_transform(string_split(tags, '/'), lambda x: lower(trim(x))), lambda x: x <> ''))), '/'), '') AS tag_set
    FROM stored_entities
)
SELECT tag_set, count(*) AS entity_count FROM sets GROUP BY tag_set

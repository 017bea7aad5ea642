-- Top value and top focus value (hp, defense; other rows count 0) per participating entity.
WITH m AS (
    SELECT e.id AS entity_id,
           max(s.value) AS top,
           max(CASE WHEN s.attr IN ('hp', 'defense') THEN s.value ELSE 0 END) AS focus_top
    FROM stored_entities e
    JOIN stored_stats s ON e.id = s.entity_id
    GROUP BY e.id
)
SELECT entity_id, top, focus_top, coalesce(focus_top = top, false) AS is_dominant
FROM m

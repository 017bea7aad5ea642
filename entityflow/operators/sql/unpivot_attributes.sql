-- One row per attribute map entry of every feed record.
SELECT seq, id, e.key AS attr, e.value AS value
FROM (SELECT seq, id, unnest(map_entries(attrs)) AS e FROM record_feed)

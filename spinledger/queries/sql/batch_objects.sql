-- Every stored poll batch, with its items if it is readable.
SELECT *, ends_with(object_key, '.json') AS accepted,
       CASE WHEN accepted AND json_valid(body) THEN
           CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items[*]') END
       END AS items
FROM play_batches

SELECT string_split(object_key, '_')[2] AS track_id, count(*) AS n_objects,
       min(object_key) AS first_key, max(object_key) AS last_key
FROM track_documents
WHERE starts_with(object_key, 'track_')
GROUP BY ALL

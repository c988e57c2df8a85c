SELECT object_key, string_split(object_key, '_')[2] AS track_id,
       try_strptime(regexp_extract(object_key, '^[^_]*_[^_]*_(\d{8}_\d{6})', 1),
                    '%Y%m%d_%H%M%S')::TIMESTAMPTZ AS fetched_at,
       strlen(body) AS n_bytes, body
FROM track_documents
WHERE starts_with(object_key, 'track_')

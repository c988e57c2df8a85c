-- Every item of a readable poll batch, with the reason if it cannot be loaded.
SELECT object_key, landed_at, listener_id, item_index, item,
       item ->> '$.played_at' AS raw_played_at,
       CASE WHEN regexp_full_match(
                    raw_played_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?Z')
                AND raw_played_at >= '0001'
            THEN try_cast(raw_played_at AS TIMESTAMPTZ) END AS played_at,
       item ->> '$.track.name' AS track_name,
       item ->> '$.track.artists[0].name' AS artist_name,
       item ->> '$.track.album.name' AS album_name,
       item ->> '$.track.id' AS track_id,
       item ->> '$.track.artists[0].id' AS artist_id,
       item ->> '$.track.album.id' AS album_id,
       try_cast(item ->> '$.track.duration_ms' AS INTEGER) AS duration_ms,
       CASE WHEN played_at IS NULL THEN 'bad_time'
            WHEN (item ->> '$.track') IS NULL THEN 'no_track'
            WHEN coalesce(json_array_length(item, '$.track.artists'), 0) = 0 THEN 'no_artist'
       END AS reason
FROM (SELECT object_key, landed_at, listener_id, unnest(items) AS item,
             (generate_subscripts(items, 1) - 1)::INTEGER AS item_index
      FROM ${batch_objects})

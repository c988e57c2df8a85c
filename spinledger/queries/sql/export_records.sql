-- Every record of a readable export; played_at is null if its time is unusable.
SELECT file_path, record_index, listener_id, record,
       record ->> '$.ts' AS raw_ts,
       CASE WHEN regexp_full_match(raw_ts, '\s*[+-]?\d+\s*')
            THEN try_cast(raw_ts AS BIGINT) END AS ms,
       CASE WHEN regexp_full_match(raw_ts, '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?Z')
                AND raw_ts >= '0001'
            THEN try_strptime(raw_ts, '%Y-%m-%dT%H:%M:%SZ')
            WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(ms)
       END::TIMESTAMPTZ AS played_at,
       CASE WHEN json_exists(record, '$.trackName') THEN record ->> '$.trackName'
            WHEN json_exists(record, '$.master_metadata_track_name')
            THEN record ->> '$.master_metadata_track_name' ELSE '' END AS track_name,
       CASE WHEN json_exists(record, '$.artistName') THEN record ->> '$.artistName'
            WHEN json_exists(record, '$.master_metadata_album_artist_name')
            THEN record ->> '$.master_metadata_album_artist_name' ELSE '' END AS artist_name,
       CASE WHEN json_exists(record, '$.albumName') THEN record ->> '$.albumName'
            WHEN json_exists(record, '$.master_metadata_album_album_name')
            THEN record ->> '$.master_metadata_album_album_name' ELSE '' END AS album_name,
       CASE WHEN json_exists(record, '$.trackId') THEN record ->> '$.trackId'
            WHEN json_exists(record, '$.track_uri')
            THEN record ->> '$.track_uri' ELSE '' END AS uri,
       CASE WHEN contains(uri, ':') THEN string_split(uri, ':')[3] ELSE uri END AS track_id,
       CASE WHEN json_type(record, '$.skipped') = 'BOOLEAN'
            THEN (record ->> '$.skipped') = 'true' END AS skipped
FROM (SELECT file_path, listener_id, unnest(records) AS record,
             (generate_subscripts(records, 1) - 1)::INTEGER AS record_index
      FROM ${export_objects})

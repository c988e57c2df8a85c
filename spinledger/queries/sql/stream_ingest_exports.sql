SELECT file_path, record_index, listener_id, played_at, track_name, artist_name, album_name,
       track_id, skipped
FROM ${export_records}
WHERE played_at IS NOT NULL

SELECT listener_id, played_at, track_name, artist_name, album_name, track_id, artist_id, album_id,
       duration_ms
FROM ${batch_items}
WHERE reason IS NULL

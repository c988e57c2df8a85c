SELECT * FROM polled_plays
UNION ALL
SELECT listener_id, played_at, track_name, artist_name, album_name, track_id, artist_id, album_id,
       duration_ms, landed_at
FROM ${batch_items}
WHERE reason IS NULL

-- Every row that competes for a place in the history.
SELECT listener_id, played_at, track_name, artist_name, album_name, track_id, skipped,
       'historical' AS source
FROM exported_plays
WHERE artist_name IS NOT NULL
UNION ALL
SELECT listener_id, played_at, track_name, artist_name, album_name, track_id, NULL, 'current'
FROM polled_plays

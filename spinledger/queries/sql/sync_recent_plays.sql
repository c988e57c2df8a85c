WITH starts AS (SELECT listener_id, old_ms AS cursor_ms FROM ${numeric_cursors})
SELECT * FROM ${load_recent_plays}
UNION ALL
SELECT listener_id, played_at, track.name, track.artists[1].name, track.album.name, track.id,
       track.artists[1].id, track.album.id, track.duration_ms
FROM ${fetched_plays}
WHERE len(track.artists) > 0

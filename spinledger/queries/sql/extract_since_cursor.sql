SELECT feed_id, listener_id, played_at, played_ms, track.id AS track_id, track.name AS track_name,
       track.artists[1].name AS artist_name
FROM ${paged_feed}
JOIN ${numeric_cursors} USING (listener_id)
WHERE played_ms > old_ms

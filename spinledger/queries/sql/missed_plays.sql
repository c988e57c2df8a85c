SELECT listener_id, played_at, feed_id, track.id AS track_id, old_ms - played_ms AS behind_ms
FROM ${paged_feed}
JOIN ${numeric_cursors} USING (listener_id)
ANTI JOIN polled_plays USING (listener_id, played_at)
ANTI JOIN ${load_recent_plays} USING (listener_id, played_at)
WHERE len(track.artists) > 0 AND played_ms > start_ms AND played_ms <= old_ms
QUALIFY feed_id = min(feed_id) OVER (PARTITION BY listener_id, played_at)

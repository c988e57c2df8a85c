WITH cursors AS ${numeric_cursors},
starts AS (SELECT listener_id, old_ms AS cursor_ms FROM cursors)
SELECT listener_id, old_ms, count(feed_id) AS n_fetched,
       coalesce(min(played_ms), old_ms) AS saved_ms,
       greatest(max(played_ms), old_ms) AS high_water_ms
FROM cursors
LEFT JOIN ${fetched_plays} USING (listener_id)
GROUP BY listener_id, old_ms

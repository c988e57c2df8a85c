WITH cursors AS ${numeric_cursors},
starts AS (SELECT listener_id, start_ms AS cursor_ms FROM cursors),
archived AS (SELECT listener_id, count(*) AS n_archived FROM ${load_recent_plays} GROUP BY ALL)
SELECT listener_id, start_ms, count(feed_id) AS n_fetched,
       CASE WHEN n_fetched > 0
            THEN 'plays_' || strftime(epoch_ms(start_ms), '%Y%m%d_%H%M%S') || '.json'
       END AS batch_name,
       coalesce(min(played_ms), old_ms) AS saved_ms,
       coalesce(n_archived, 0) + count(*) FILTER (len(track.artists) > 0) AS n_table_rows
FROM cursors
LEFT JOIN ${fetched_plays} USING (listener_id)
LEFT JOIN archived USING (listener_id)
GROUP BY listener_id, start_ms, old_ms, n_archived

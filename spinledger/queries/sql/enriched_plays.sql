SELECT h.listener_id, h.played_at, h.track_id, h.track_name, h.skipped, h.source,
       t.track_id IS NOT NULL AS in_dimension, t.artist_id, t.album_id, t.album_release_date,
       t.duration_ms, t.explicit, t.popularity
FROM ${build_all_plays} AS h
LEFT JOIN ${first_snapshots} AS t ON t.track_id = h.track_id

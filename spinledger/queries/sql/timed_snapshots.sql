-- One snapshot per track and fetch time.
SELECT s.track_id, a.fetched_at, s.name, s.popularity
FROM ${track_snapshots} AS s
JOIN ${compact_track_archive} AS a USING (object_key)
WHERE s.track_id IS NOT NULL AND a.fetched_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.track_id, a.fetched_at ORDER BY object_key) = 1

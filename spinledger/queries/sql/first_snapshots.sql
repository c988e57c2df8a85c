-- The first document of each track, and every document without an id.
SELECT *
FROM ${track_snapshots}
QUALIFY track_id IS NULL OR object_key = min(object_key) OVER (PARTITION BY track_id)

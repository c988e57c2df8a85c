-- The dimension without last_updated, which is the time of the load.
SELECT * EXCLUDE (object_key, landed_at, artists) FROM ${first_snapshots}

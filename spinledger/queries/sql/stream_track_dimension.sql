SELECT * EXCLUDE (landed_at, artists) FROM ${first_snapshots}

SELECT * FROM ${successful_lookups}
ANTI JOIN ${fetched_track_ids} USING (track_id)

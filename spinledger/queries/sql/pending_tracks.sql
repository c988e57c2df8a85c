SELECT track_id, track_name, play_count, row_number() OVER (ORDER BY counts.priority) AS priority
FROM ${track_play_counts} AS counts
ANTI JOIN ${fetched_track_ids} USING (track_id)

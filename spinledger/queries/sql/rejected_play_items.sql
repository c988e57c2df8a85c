SELECT object_key, item_index, listener_id, reason, raw_played_at, track_name
FROM ${batch_items}
WHERE reason IS NOT NULL

SELECT file_path, record_index, listener_id,
       CASE WHEN raw_ts IS NULL THEN 'missing_ts' ELSE 'bad_ts' END AS reason, raw_ts, track_name
FROM ${export_records}
WHERE played_at IS NULL

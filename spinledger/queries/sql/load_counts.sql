WITH files AS (
    SELECT 'play_batches' AS source_table, object_key AS file_key, body, accepted, len(items) AS n
    FROM ${batch_objects}
    UNION ALL
    SELECT 'export_files', file_path, body, accepted, len(records) FROM ${export_objects}
    UNION ALL
    SELECT 'track_documents', object_key, body, starts_with(object_key, 'track_'),
           CASE WHEN object_key IN (SELECT object_key FROM ${track_snapshots}) THEN 1 END
    FROM track_documents),
loaded AS (
    SELECT 'play_batches' AS source_table, object_key AS file_key
    FROM ${batch_items} WHERE reason IS NULL
    UNION ALL
    SELECT 'export_files', file_path FROM ${stream_ingest_exports}
    UNION ALL
    SELECT 'track_documents', object_key FROM ${first_snapshots})
SELECT source_table, file_key, strlen(body) AS n_bytes,
       CASE WHEN NOT accepted THEN 'ignored' WHEN n IS NULL THEN 'unreadable'
            WHEN n = 0 THEN 'empty' ELSE 'read' END AS status,
       coalesce(n, 0) AS n_records, coalesce(n_rows, 0) AS n_loaded
FROM files
LEFT JOIN (SELECT source_table, file_key, count(*) AS n_rows FROM loaded GROUP BY ALL)
    USING (source_table, file_key)

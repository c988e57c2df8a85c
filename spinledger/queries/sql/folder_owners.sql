WITH files AS (
    SELECT object_key, listener_id, true AS is_batch FROM play_batches
    UNION ALL
    SELECT file_path, listener_id, false FROM export_files),
folders AS (
    SELECT CASE WHEN contains(object_key, '/') THEN split_part(object_key, '/', 1) END AS folder,
           min(listener_id) AS least_id, count(DISTINCT listener_id) AS n_listeners,
           count(*) FILTER (is_batch) AS n_batches, count(*) FILTER (NOT is_batch) AS n_exports
    FROM files
    GROUP BY folder)
SELECT folder, CASE WHEN folder IS NOT NULL AND n_listeners = 1 THEN least_id END AS listener_id,
       CASE WHEN folder IS NULL THEN 'no_folder' WHEN n_listeners = 1 THEN 'owned'
            ELSE 'disputed' END AS status,
       n_listeners, n_batches, n_exports
FROM folders

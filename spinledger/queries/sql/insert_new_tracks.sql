SELECT object_key, CASE WHEN landed_at < '2024-07-01' THEN 1 ELSE 2 END AS load_run,
       * EXCLUDE (object_key, landed_at, artists)
FROM ${track_snapshots}
QUALIFY track_id IS NULL
    OR row_number() OVER (PARTITION BY track_id ORDER BY load_run, object_key) = 1

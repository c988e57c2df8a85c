WITH before AS ${build_all_plays},
all_exports AS (FROM exported_plays UNION ALL BY NAME FROM ${load_historical_plays}),
all_polls AS (FROM polled_plays UNION ALL BY NAME FROM ${sync_recent_plays}),
after AS (
    WITH exported_plays AS (FROM all_exports), polled_plays AS (FROM all_polls)
    FROM ${build_all_plays}),
archive AS (
    SELECT object_key, landed_at, body FROM track_documents
    UNION ALL
    SELECT 'track_' || track_id || '_20250102_030405.json', NULL, to_json(document)::VARCHAR
    FROM track_catalog
    SEMI JOIN after USING (track_id)
    ANTI JOIN ${fetched_track_ids} USING (track_id)
    WHERE failure IS NULL AND document IS NOT NULL),
dimension AS (WITH track_documents AS (FROM archive) FROM ${first_snapshots})
SELECT after.listener_id, count(before.source) AS n_before, count(*) AS n_after,
       count(*) FILTER (before.source IS NOT NULL AND before IS DISTINCT FROM after) AS n_replaced,
       count(dimension.track_id) AS n_described, max(after.played_at) AS newest_play
FROM after
LEFT JOIN before
    ON before.listener_id = after.listener_id
    AND before.played_at IS NOT DISTINCT FROM after.played_at
LEFT JOIN dimension ON dimension.track_id = after.track_id
GROUP BY after.listener_id

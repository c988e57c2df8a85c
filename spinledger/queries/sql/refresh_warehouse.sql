WITH exported_plays AS ${load_historical_plays},
polled_plays AS ${load_recent_plays},
archive AS (
    SELECT object_key, landed_at, body FROM track_documents
    UNION ALL
    SELECT object_key, NULL, to_json(document)::VARCHAR
    FROM ${enrich_tracks} JOIN track_catalog USING (track_id)),
dimension AS (WITH track_documents AS (FROM archive) FROM ${first_snapshots})
SELECT h.track_id, h.track_name, count(*) AS play_count,
       count(*) FILTER (h.source = 'historical') AS n_historical,
       d.track_id IS NOT NULL AS in_dimension, d.artist_id, d.duration_ms, d.popularity
FROM ${build_all_plays} AS h
LEFT JOIN dimension AS d ON d.track_id = h.track_id
WHERE h.track_id IS NOT NULL
GROUP BY ALL

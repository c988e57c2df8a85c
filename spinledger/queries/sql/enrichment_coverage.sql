WITH judged AS (
    SELECT source, nullif(track_id, '') AS id,
           CASE WHEN coalesce(track_id, '') = '' THEN 'no_id'
                WHEN track_id IN (SELECT track_id FROM ${first_snapshots}) THEN 'described'
                WHEN track_id IN (SELECT track_id FROM ${fetched_track_ids}) THEN 'stuck'
                ELSE 'pending' END AS status
    FROM ${build_all_plays})
SELECT source, status, count(*) AS n_plays, count(DISTINCT id) AS n_tracks,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS play_share
FROM judged
GROUP BY source, status

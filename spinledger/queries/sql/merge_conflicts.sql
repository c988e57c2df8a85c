SELECT listener_id, played_at, count(DISTINCT nullif(c.track_id, '')) AS n_track_ids,
       count(*) AS n_candidates, h.track_id AS kept_track_id, h.source AS kept_source
FROM ${candidates} AS c
JOIN ${build_all_plays} AS h USING (listener_id, played_at)
GROUP BY ALL
HAVING n_track_ids >= 2

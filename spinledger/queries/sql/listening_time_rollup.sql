WITH plays AS (
    SELECT listener_id, year(day)::INTEGER AS play_year, month(day)::INTEGER AS play_month,
           track_id, duration_ms
    FROM ${dated_history}
    LEFT JOIN ${first_snapshots} USING (track_id))
SELECT CASE WHEN listener_id IS NULL THEN 'all' WHEN play_year IS NULL THEN 'listener'
            WHEN play_month IS NULL THEN 'year' ELSE 'month' END AS grain,
       listener_id, play_year, play_month, count(*) AS n_plays,
       count(DISTINCT nullif(track_id, '')) AS n_tracks, count(duration_ms) AS n_with_length,
       coalesce(sum(duration_ms), 0)::BIGINT AS track_ms
FROM plays
GROUP BY ROLLUP (listener_id, play_year, play_month)
HAVING n_plays > 0

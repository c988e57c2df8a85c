-- The counts whose largest approx_heavy_tracks estimates.
SELECT date_trunc('month', played_at)::DATE AS month_start, track_id, count(*) AS n_rows
FROM polled_plays
WHERE played_at IS NOT NULL AND track_id <> ''
GROUP BY month_start, track_id

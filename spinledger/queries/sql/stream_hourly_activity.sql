SELECT date_trunc('hour', played_at) AS hour_start, count(*) AS n_rows,
       count(DISTINCT (listener_id, played_at)) AS n_plays,
       count(DISTINCT listener_id) AS n_listeners,
       count(*) FILTER (loaded_at > played_at + INTERVAL 24 HOURS) AS n_late_rows
FROM polled_plays
WHERE played_at IS NOT NULL
GROUP BY ALL

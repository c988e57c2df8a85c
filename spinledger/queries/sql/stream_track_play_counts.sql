SELECT track_id, count(*) AS play_count, min(played_at) AS first_played_at,
       max(played_at) AS last_played_at
FROM (SELECT DISTINCT listener_id, played_at, track_id FROM polled_plays)
WHERE played_at IS NOT NULL AND track_id IS NOT NULL
GROUP BY track_id

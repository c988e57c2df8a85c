SELECT listener_id,
       (row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, track_id, track_name))
           ::INTEGER AS place,
       track_id, track_name, count(*) AS play_count, min(played_at) AS first_played_at,
       max(played_at) AS last_played_at
FROM ${build_all_plays}
WHERE track_id IS NOT NULL
GROUP BY listener_id, track_id, track_name
QUALIFY place <= 10

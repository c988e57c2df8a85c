SELECT listener_id, played_at, track_id, track_name, artist_name,
       epoch_ms(date_trunc('millisecond', played_at)) AS high_water_ms,
       max(loaded_at) OVER (PARTITION BY listener_id) AS last_loaded_at
FROM polled_plays
WHERE played_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listener_id ORDER BY played_at DESC, track_id, track_name, artist_name) = 1

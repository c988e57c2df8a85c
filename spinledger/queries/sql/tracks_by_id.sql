SELECT track_id, name, artist_name, album_name, duration_ms, popularity, track_url
FROM ${first_snapshots}
WHERE track_id IN (
    SELECT track_id FROM polled_plays
    WHERE played_at::DATE = (SELECT max(played_at)::DATE FROM polled_plays))

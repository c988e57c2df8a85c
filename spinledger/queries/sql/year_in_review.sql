WITH plays AS (
    SELECT h.listener_id, year(h.day)::INTEGER AS play_year, h.day, h.track_id, h.artist_name,
           t.duration_ms,
           count(*) OVER (PARTITION BY h.listener_id, play_year, h.track_id) AS track_plays,
           count(*) OVER (PARTITION BY h.listener_id, play_year, h.artist_name) AS artist_plays,
           count(*) OVER (PARTITION BY h.listener_id, h.day) AS day_plays
    FROM ${dated_history} AS h
    LEFT JOIN ${first_snapshots} AS t ON t.track_id = h.track_id)
SELECT listener_id, play_year, count(*) AS n_plays, count(DISTINCT day)::INTEGER AS active_days,
       coalesce(sum(duration_ms), 0)::BIGINT AS track_ms,
       first(track_id ORDER BY track_plays DESC, track_id) FILTER (track_id <> '') AS top_track_id,
       first(artist_name ORDER BY artist_plays DESC, artist_name) FILTER (artist_name <> '')
           AS top_artist,
       first(day ORDER BY day_plays DESC, day) AS busiest_day,
       (rank() OVER (PARTITION BY play_year ORDER BY count(*)) - 1)
           / count(*) OVER (PARTITION BY play_year) AS ahead_of
FROM plays
GROUP BY listener_id, play_year

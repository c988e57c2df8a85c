WITH steps AS (
    SELECT listener_id, lag(track_id) OVER listener AS from_track_id, track_id AS to_track_id,
           played_at <= lag(played_at) OVER listener + INTERVAL 30 MINUTES AS in_session
    FROM ${dated_history}
    WINDOW listener AS (PARTITION BY listener_id ORDER BY played_at))
SELECT from_track_id, to_track_id, count(*) AS n_transitions,
       count(DISTINCT listener_id) AS n_listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY from_track_id) AS probability
FROM steps
WHERE in_session AND from_track_id <> '' AND to_track_id <> ''
GROUP BY from_track_id, to_track_id

WITH tracks AS (
    SELECT track_id, album_id,
           max(album_total_tracks) FILTER (album_total_tracks > 0) OVER (PARTITION BY album_id)
               AS total_tracks
    FROM ${first_snapshots}
    WHERE album_id IS NOT NULL),
plays AS (
    SELECT *, count(DISTINCT track_id) OVER (PARTITION BY listener_id, album_id ORDER BY played_at)
                  AS heard
    FROM ${dated_history}
    JOIN tracks USING (track_id))
SELECT listener_id, album_id, max(heard) AS tracks_heard, total_tracks,
       least(max(heard), total_tracks) / total_tracks AS completion,
       min(played_at) FILTER (heard >= total_tracks) AS completed_at
FROM plays
GROUP BY listener_id, album_id, total_tracks

WITH plays AS (
    SELECT *, played_at > lag(played_at) OVER (PARTITION BY listener_id ORDER BY played_at)
                  + INTERVAL 30 MINUTES AS opens
    FROM ${dated_history}),
numbered AS (
    SELECT *, 1 + count(*) FILTER (opens) OVER (PARTITION BY listener_id ORDER BY played_at)
                  AS session_no
    FROM plays)
SELECT listener_id, session_no, min(played_at) AS started_at, max(played_at) AS ended_at,
       count(*) AS n_plays, count(*) FILTER (skipped) AS n_skipped,
       count(DISTINCT nullif(artist_name, '')) AS n_artists,
       first(track_id ORDER BY played_at) AS first_track_id
FROM numbered
GROUP BY listener_id, session_no

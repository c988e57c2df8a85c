WITH plays AS (
    SELECT *, min(month_start) OVER (PARTITION BY listener_id, track_id) AS first_month
    FROM ${dated_history}
    WHERE track_id <> ''),
months AS (
    SELECT listener_id, month_start, count(*) AS n_plays, count(DISTINCT track_id) AS n_tracks,
           count(DISTINCT track_id) FILTER (first_month = month_start) AS n_new_tracks
    FROM plays
    GROUP BY listener_id, month_start)
SELECT *, n_new_tracks / n_tracks AS new_share,
       (sum(n_new_tracks) OVER (PARTITION BY listener_id ORDER BY month_start))::BIGINT
           AS tracks_so_far
FROM months

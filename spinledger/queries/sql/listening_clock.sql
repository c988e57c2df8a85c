WITH local_plays AS (
    SELECT listener_id, timezone(coalesce(time_zone, 'UTC'), played_at) AS local_time
    FROM ${dated_history}
    LEFT JOIN (FROM poll_cursors WHERE time_zone IN (SELECT name FROM pg_timezone_names()))
        USING (listener_id))
SELECT listener_id, isodow(local_time)::INTEGER AS local_weekday,
       hour(local_time)::INTEGER AS local_hour, count(*) AS n_plays,
       count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS play_share
FROM local_plays
GROUP BY listener_id, local_weekday, local_hour

WITH plays AS (
    SELECT *, played_at > lag(played_at) OVER (PARTITION BY listener_id ORDER BY played_at)
                  + INTERVAL 30 MINUTES AS opens
    FROM (SELECT DISTINCT listener_id, played_at FROM polled_plays WHERE played_at IS NOT NULL)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY listener_id ORDER BY played_at) AS number
    FROM plays)
SELECT listener_id, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS n_plays
FROM numbered
GROUP BY listener_id, number

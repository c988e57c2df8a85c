WITH days AS (
    SELECT listener_id, day, count(*) AS n,
           day - lag(day) OVER (PARTITION BY listener_id ORDER BY day) - 1 AS idle
    FROM ${dated_history}
    GROUP BY listener_id, day),
numbered AS (
    SELECT *, count(*) FILTER (idle > 0) OVER (PARTITION BY listener_id ORDER BY day) AS streak
    FROM days)
SELECT listener_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS n_days,
       sum(n)::BIGINT AS n_plays, first(idle ORDER BY day)::INTEGER AS idle_days_before
FROM numbered
GROUP BY listener_id, streak

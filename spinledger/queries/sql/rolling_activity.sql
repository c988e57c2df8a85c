WITH days AS (SELECT listener_id, day, count(*) AS n FROM ${dated_history} GROUP BY ALL)
SELECT play_date, (sum(n) FILTER (day = play_date))::BIGINT AS n_plays,
       count(*) FILTER (day = play_date) AS n_listeners,
       (sum(n) FILTER (day > play_date - 7))::BIGINT AS plays_7d,
       count(DISTINCT listener_id) FILTER (day > play_date - 7) AS listeners_7d,
       count(DISTINCT listener_id) AS listeners_28d
FROM (SELECT DISTINCT day AS play_date FROM days)
JOIN days ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date

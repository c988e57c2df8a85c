WITH chart AS (
    SELECT date_trunc('week', day)::DATE AS week_start, track_id, count(*) AS play_count,
           count(DISTINCT listener_id) AS n_listeners,
           row_number() OVER (PARTITION BY week_start ORDER BY play_count DESC, track_id) AS place
    FROM ${dated_history}
    WHERE track_id <> ''
    GROUP BY week_start, track_id
    QUALIFY place <= 40)
SELECT c.week_start, c.place::INTEGER AS place, c.track_id, c.play_count, c.n_listeners,
       p.place::INTEGER AS previous_place,
       count(*) OVER (PARTITION BY c.track_id ORDER BY c.week_start) AS weeks_on_chart
FROM chart AS c
LEFT JOIN chart AS p ON p.track_id = c.track_id AND p.week_start = c.week_start - 7

-- The feed rows that a poll takes; the caller defines starts(listener_id, cursor_ms).
WITH feed AS ${paged_feed},
taken AS (
    SELECT listener_id, page
    FROM feed JOIN starts USING (listener_id)
    WHERE cursor_ms IS NOT NULL
    GROUP BY listener_id, page, cursor_ms
    WINDOW earlier AS (
        PARTITION BY listener_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY page = 0 OR (min(min(played_ms)) OVER earlier > cursor_ms
                         AND sum(sum(n_bytes)) OVER earlier < 1073741824))
SELECT * FROM feed JOIN taken USING (listener_id, page)

WITH numbered AS (
    SELECT * EXCLUDE (page),
           (row_number() OVER (PARTITION BY listener_id ORDER BY place) - 1) // 50 AS page
    FROM ${paged_feed}
    WHERE played_at < '2024-12-25')
SELECT listener_id, page, count(*) AS n_plays, max(played_ms) AS newest_ms,
       min(played_ms) AS oldest_ms, last(track.name ORDER BY place) AS oldest_track,
       last(track.artists[1].name ORDER BY place) AS oldest_artist
FROM numbered
GROUP BY listener_id, page

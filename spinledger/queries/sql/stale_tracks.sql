SELECT track_id, fetched_at, count(*) AS stale_plays, max(played_at) AS last_played_at,
       row_number() OVER (ORDER BY count(*) DESC, track_id) AS priority
FROM ${dated_history}
JOIN (SELECT track_id, max(fetched_at) AS fetched_at FROM ${timed_snapshots} GROUP BY track_id)
    USING (track_id)
WHERE played_at > fetched_at + INTERVAL 90 DAYS
GROUP BY track_id, fetched_at

SELECT h.listener_id, h.played_at, h.track_id, s.fetched_at, s.popularity
FROM ${dated_history} AS h
ASOF LEFT JOIN ${timed_snapshots} AS s ON s.track_id = h.track_id AND h.played_at >= s.fetched_at
WHERE h.track_id <> ''

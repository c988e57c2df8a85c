SELECT c.artist_id, min(c.artist_name) AS artist_name, count(*) FILTER (leads) AS lead_plays,
       count(*) FILTER (NOT leads) AS guest_plays, count(DISTINCT track_id) AS n_tracks,
       count(DISTINCT listener_id) AS n_listeners
FROM ${dated_history}
JOIN ${credits} AS c USING (track_id)
GROUP BY c.artist_id

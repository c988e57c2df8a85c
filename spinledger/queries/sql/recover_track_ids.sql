WITH named AS (FROM ${dated_history} WHERE artist_name <> '' AND track_name <> ''),
proposals AS (
    SELECT artist_name, track_name, count(*) AS n,
           first(track_id ORDER BY plays DESC, track_id) AS id
    FROM (SELECT artist_name, track_name, track_id, count(*) AS plays
          FROM named WHERE track_id <> '' GROUP BY ALL)
    GROUP BY ALL)
SELECT listener_id, played_at, artist_name, track_name, coalesce(n, 0) AS n_candidates,
       id AS recovered_track_id
FROM named
LEFT JOIN proposals USING (artist_name, track_name)
WHERE coalesce(track_id, '') = ''

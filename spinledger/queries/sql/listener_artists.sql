-- Who has played whom, with the size of the artist's audience and the listener's repertoire.
SELECT listener_id, artist_name, count(*) OVER (PARTITION BY artist_name) AS n_listeners,
       count(*) OVER (PARTITION BY listener_id) AS n_artists
FROM ${dated_history}
WHERE artist_name <> ''
GROUP BY listener_id, artist_name

WITH heard AS ${listener_artists},
pairs AS (
    SELECT a.artist_name, b.artist_name AS similar_artist, count(*) AS n_shared,
           count(*) / (a.n_listeners + b.n_listeners - count(*)) AS jaccard
    FROM heard AS a
    JOIN heard AS b ON a.listener_id = b.listener_id AND a.artist_name <> b.artist_name
    GROUP BY a.artist_name, b.artist_name, a.n_listeners, b.n_listeners
    HAVING n_shared >= 3)
SELECT artist_name,
       (row_number() OVER (PARTITION BY artist_name ORDER BY jaccard DESC, similar_artist))::INTEGER
           AS place,
       similar_artist, n_shared, jaccard
FROM pairs
QUALIFY place <= 10

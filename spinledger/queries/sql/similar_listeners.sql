WITH heard AS ${listener_artists}
SELECT a.listener_id AS listener_a, b.listener_id AS listener_b, count(*) AS n_shared,
       count(*) / (a.n_artists + b.n_artists - count(*)) AS jaccard
FROM heard AS a
JOIN heard AS b ON a.artist_name = b.artist_name AND a.listener_id < b.listener_id
GROUP BY a.listener_id, b.listener_id, a.n_artists, b.n_artists
HAVING n_shared >= 10 AND jaccard >= 0.4

WITH entries AS (
    SELECT DISTINCT listener_id, day, artist_name AS name
    FROM ${dated_history} WHERE artist_name <> ''),
pairs AS (
    SELECT listener_id, day, a.name AS artist_1, b.name AS artist_2
    FROM entries AS a JOIN entries AS b USING (listener_id, day)
    WHERE a.name < b.name),
sets AS (
    SELECT artist_1, artist_2, NULL AS artist_3 FROM pairs
    UNION ALL
    SELECT artist_1, artist_2, name FROM pairs JOIN entries USING (listener_id, day)
    WHERE artist_2 < name)
SELECT artist_1, artist_2, artist_3, count(*) AS n_baskets,
       count(*) / (SELECT count(DISTINCT (listener_id, day)) FROM entries) AS support
FROM sets
GROUP BY artist_1, artist_2, artist_3
HAVING n_baskets >= 5
   AND n_baskets * 500 >= (SELECT count(DISTINCT (listener_id, day)) FROM entries)

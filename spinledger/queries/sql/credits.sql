-- Each artist id on each identified track, once.
SELECT track_id, artist ->> '$.id' AS artist_id, min(artist ->> '$.name') AS artist_name,
       min(billing) = 1 AS leads
FROM (SELECT track_id, unnest(artists) AS artist, generate_subscripts(artists, 1) AS billing
      FROM ${first_snapshots})
WHERE track_id IS NOT NULL AND artist_id IS NOT NULL
GROUP BY track_id, artist_id

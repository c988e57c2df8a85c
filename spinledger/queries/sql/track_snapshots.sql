-- Every readable track document.
SELECT object_key, landed_at,
       document ->> '$.id' AS track_id,
       document ->> '$.name' AS name,
       document ->> '$.album.id' AS album_id,
       document ->> '$.album.name' AS album_name,
       document ->> '$.album.release_date' AS album_release_date,
       try_cast(document ->> '$.album.total_tracks' AS INTEGER) AS album_total_tracks,
       document ->> '$.artists[0].id' AS artist_id,
       document ->> '$.artists[0].name' AS artist_name,
       try_cast(document ->> '$.duration_ms' AS INTEGER) AS duration_ms,
       try_cast(document ->> '$.explicit' AS BOOLEAN) AS explicit,
       try_cast(document ->> '$.popularity' AS INTEGER) AS popularity,
       document ->> '$.preview_url' AS preview_url,
       document ->> '$.external_urls.web' AS track_url,
       try_cast(document ->> '$.is_local' AS BOOLEAN) AS is_local,
       try_cast(document ->> '$.disc_number' AS INTEGER) AS disc_number,
       try_cast(document ->> '$.track_number' AS INTEGER) AS track_number,
       json_extract(document, '$.artists[*]') AS artists
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM track_documents)
WHERE starts_with(object_key, 'track_') AND json_type(document) = 'OBJECT'

WITH filled AS (
    SELECT [count(*), count(listener_id), count(played_at), count(track_name), count(artist_name),
            count(album_name), count(track_id), count(skipped), count(source)] AS counts
    FROM ${build_all_plays})
SELECT entry.*, name IN ('played_at', 'track_name', 'artist_name') AS tested_not_null,
       (SELECT counts[position + 1] FROM filled) AS n_filled
FROM (VALUES
    (0, 'all_plays', NULL, 'Combined view of historical and current plays'),
    (1, 'listener_id', 'bigint', NULL),
    (2, 'played_at', 'timestamp', 'When the track was played'),
    (3, 'track_name', 'string', 'Name of the track'),
    (4, 'artist_name', 'string', 'Name of the artist'),
    (5, 'album_name', 'string', NULL),
    (6, 'track_id', 'string', 'Track ID'),
    (7, 'skipped', 'boolean', NULL),
    (8, 'source', 'string', NULL)) AS entry(position, name, data_type, description)

-- The history: one row per listener and instant, the export first.
SELECT *
FROM ${candidates}
QUALIFY row_number() OVER (
    PARTITION BY listener_id, played_at
    ORDER BY source = 'current', track_id, track_name, artist_name, album_name, skipped) = 1

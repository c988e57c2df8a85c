-- The log of both runs, without the clock times and the object names made from them.
WITH queue AS (
    SELECT track_id, outcome, document_id,
           row_number() OVER (ORDER BY play_count DESC, track_id) - 1 AS place,
           (count(*) OVER () + 3) // 4 AS wave_size
    FROM (SELECT track_id, sum(play_count) AS play_count FROM ${pending_tracks} GROUP BY track_id)
    JOIN ${lookup_tracks_throttled} USING (track_id))
SELECT 1 AS run_no, track_id, (place // wave_size + 1)::INTEGER AS wave, outcome, document_id
FROM queue
WHERE place < 2 * wave_size
UNION ALL
SELECT 2, track_id, ((row_number() OVER (ORDER BY place) - 1) // wave_size + 1)::INTEGER, outcome,
       document_id
FROM queue
WHERE place >= 2 * wave_size OR outcome <> 'ok'

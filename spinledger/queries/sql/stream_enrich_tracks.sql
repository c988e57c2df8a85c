SELECT track_id, document.id AS document_id, document.name AS name,
       document.popularity AS popularity
FROM track_catalog
SEMI JOIN polled_plays USING (track_id)
ANTI JOIN ${fetched_track_ids} USING (track_id)
WHERE failure IS NULL AND document IS NOT NULL

-- What the catalog answers for every played track that it has a document for.
SELECT track_id, play_count, 'track_' || track_id || '_20250102_030405.json' AS object_key,
       document.id AS document_id, document.name AS name, document.popularity AS popularity
FROM (SELECT track_id, count(*) AS play_count FROM ${build_all_plays} GROUP BY track_id)
JOIN track_catalog USING (track_id)
WHERE failure IS NULL AND document IS NOT NULL

SELECT p.track_id,
       CASE WHEN c.track_id IS NULL THEN 'not_found' WHEN c.failure IS NOT NULL THEN 'failed'
            WHEN c.document IS NULL THEN 'empty' ELSE 'ok' END AS outcome,
       c.failure,
       CASE WHEN outcome = 'ok' THEN c.document.id END AS document_id,
       CASE WHEN outcome = 'ok' THEN c.document.name END AS name
FROM (SELECT DISTINCT track_id FROM ${pending_tracks}) AS p
LEFT JOIN track_catalog AS c ON c.track_id = p.track_id

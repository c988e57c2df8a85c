WITH RECURSIVE credits AS ${credits},
links AS (
    SELECT DISTINCT a.artist_id, b.artist_id AS partner
    FROM credits AS a JOIN credits AS b ON a.track_id = b.track_id AND a.artist_id <> b.artist_id),
degrees AS (
    SELECT artist_id, count(partner) AS n_collaborators
    FROM (SELECT DISTINCT artist_id FROM credits) LEFT JOIN links USING (artist_id)
    GROUP BY artist_id),
reached (artist_id, hops) USING KEY (artist_id) AS (
    (SELECT artist_id, 0 FROM degrees ORDER BY n_collaborators DESC, artist_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT partner, hops + 1
    FROM reached JOIN links USING (artist_id)
    WHERE partner NOT IN (SELECT artist_id FROM recurring.reached))
SELECT artist_id, n_collaborators, hops FROM degrees LEFT JOIN reached USING (artist_id)

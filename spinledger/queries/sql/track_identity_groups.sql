WITH RECURSIVE plays AS (FROM ${dated_history} WHERE track_id <> ''),
named AS (
    SELECT DISTINCT track_id, artist_name, track_name
    FROM plays WHERE artist_name <> '' AND track_name <> ''),
labels (track_id, label) USING KEY (track_id) AS (
    SELECT DISTINCT track_id, track_id FROM plays
    UNION ALL
    SELECT track_id, min(offer)
    FROM (SELECT artist_name, track_name, min(label) AS offer
          FROM labels JOIN named USING (track_id) GROUP BY ALL)
    JOIN named USING (artist_name, track_name)
    JOIN recurring.labels USING (track_id)
    WHERE offer < label
    GROUP BY track_id)
SELECT track_id, label AS canonical_id, count(*) OVER (PARTITION BY label) AS group_size,
       (sum(n) OVER (PARTITION BY label))::BIGINT AS group_plays
FROM labels
JOIN (SELECT track_id, count(*) AS n FROM plays GROUP BY ALL) USING (track_id)

WITH history AS ${build_all_plays}
SELECT *, failures = 0 AS passed
FROM (SELECT 'played_at' AS column_name, count(*) AS n_rows, count(*) - count(played_at) AS failures
      FROM history
      UNION ALL
      SELECT 'track_name', count(*), count(*) - count(track_name) FROM history
      UNION ALL
      SELECT 'artist_name', count(*), count(*) - count(artist_name) FROM history)

SELECT track_id, track_name, count(*) AS play_count,
       row_number() OVER (ORDER BY count(*) DESC, track_id, track_name) AS priority
FROM ${build_all_plays}
WHERE track_id IS NOT NULL
GROUP BY track_id, track_name

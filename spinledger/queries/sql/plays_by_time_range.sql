SELECT * FROM ${build_all_plays}
WHERE played_at >= '2024-03-10' AND played_at < '2024-05-20'

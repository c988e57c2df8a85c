WITH early_exported AS (FROM exported_plays WHERE loaded_at < '2024-07-01'),
early_polled AS (FROM polled_plays WHERE loaded_at < '2024-07-01'),
early AS (
    WITH exported_plays AS (FROM early_exported), polled_plays AS (FROM early_polled)
    FROM ${build_all_plays})
SELECT kind, source, count(*) AS n_plays, count(DISTINCT listener_id) AS n_listeners,
       max(played_at) AS newest_play
FROM (SELECT 'view' AS kind, * FROM ${build_all_plays} UNION ALL SELECT 'table', * FROM early)
GROUP BY kind, source

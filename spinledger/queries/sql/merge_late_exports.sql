WITH before AS ${build_all_plays},
all_exports AS (FROM exported_plays UNION ALL BY NAME FROM ${load_historical_plays}),
after AS (WITH exported_plays AS (FROM all_exports) FROM ${build_all_plays})
SELECT after.*,
       CASE WHEN before.source IS NULL THEN 'inserted'
            WHEN before IS DISTINCT FROM after THEN 'replaced' ELSE 'unchanged' END AS change_type
FROM after
LEFT JOIN before
    ON before.listener_id = after.listener_id
    AND before.played_at IS NOT DISTINCT FROM after.played_at

-- The figures that approx_audience estimates.
SELECT artist_name, coalesce(month, 'all') AS period_label, count(*) AS n_rows,
       count(DISTINCT listener_id) AS n_listeners
FROM (SELECT *, strftime(played_at, '%Y-%m') AS month
      FROM (FROM exported_plays UNION ALL BY NAME FROM polled_plays))
WHERE played_at IS NOT NULL AND artist_name <> ''
GROUP BY artist_name, ROLLUP (month)

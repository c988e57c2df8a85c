-- All the delays whose percentiles approx_load_delay estimates, in ascending order.
SELECT source, date_trunc('month', loaded_at)::DATE AS month_start,
       list_sort(list(datediff('millisecond', played_at, loaded_at))) AS delays_ms
FROM (SELECT 'historical' AS source, played_at, loaded_at FROM exported_plays
      UNION ALL
      SELECT 'current', played_at, loaded_at FROM polled_plays)
WHERE played_at IS NOT NULL
GROUP BY source, month_start

WITH items AS (
    SELECT *, dense_rank() OVER (PARTITION BY listener_id ORDER BY landed_at, object_key) AS poll
    FROM ${batch_items}
    WHERE reason IS NULL),
judged AS (
    SELECT *, poll = min(poll) OVER (PARTITION BY listener_id, played_at) AS is_new,
           max(played_at) OVER (
               PARTITION BY listener_id ORDER BY poll
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM items)
SELECT object_key, listener_id, count(*) AS n_rows, count(DISTINCT played_at) AS n_plays,
       count(DISTINCT played_at) FILTER (is_new) AS n_new,
       count(DISTINCT played_at) FILTER (is_new AND played_at < newest_before) AS n_late
FROM judged
GROUP BY object_key, listener_id

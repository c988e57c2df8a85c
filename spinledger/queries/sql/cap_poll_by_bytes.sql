WITH pages AS (
    SELECT listener_id, page, count(*) AS n_plays, sum(n_bytes)::BIGINT AS page_bytes,
           (sum(sum(n_bytes)) OVER (PARTITION BY listener_id ORDER BY page))::BIGINT AS total_bytes
    FROM ${paged_feed}
    GROUP BY listener_id, page)
SELECT *, bool_or(total_bytes - page_bytes >= 32768) OVER (PARTITION BY listener_id) AS cut_short
FROM pages
QUALIFY total_bytes - page_bytes < 32768

WITH instants AS (
    SELECT listener_id, played_at, bool_or(source = 'historical') AS exported,
           bool_or(source = 'current') AS polled
    FROM ${candidates}
    WHERE played_at IS NOT NULL
    GROUP BY ALL)
SELECT listener_id, date_trunc('month', played_at)::DATE AS month_start,
       count(*) FILTER (exported AND polled) AS n_both,
       count(*) FILTER (exported AND NOT polled) AS n_export_only,
       count(*) FILTER (polled AND NOT exported) AS n_poll_only,
       n_both / nullif(n_both + n_export_only, 0) AS poll_recall
FROM instants
GROUP BY listener_id, month_start

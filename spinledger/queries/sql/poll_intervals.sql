WITH runs AS (
    SELECT listener_id,
           lag(played_at, 50) OVER (PARTITION BY listener_id ORDER BY played_at) AS began,
           datediff('millisecond', began, played_at) AS took
    FROM ${reconciled_history})
SELECT listener_id, count(*) AS n_plays, min(took) AS overflow_ms,
       first(began ORDER BY took, began) AS burst_from
FROM runs
GROUP BY listener_id

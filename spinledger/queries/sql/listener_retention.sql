WITH plays AS (
    SELECT listener_id, CASE WHEN month_start >= '2000-01-01' THEN month_start END AS month_start
    FROM ${dated_history}),
cohorts AS (
    SELECT listener_id, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM plays
    GROUP BY listener_id)
SELECT cohort_month, datediff('month', cohort_month, month_start)::INTEGER AS months_since,
       count(DISTINCT p.listener_id) AS n_listeners, count(*) AS n_plays,
       n_listeners / cohort_size AS retention
FROM plays AS p
LEFT JOIN cohorts AS c ON c.listener_id = p.listener_id AND p.month_start IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size

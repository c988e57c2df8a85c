WITH compared AS (
    SELECT *, lag(fetched_at) OVER track IS NULL
              OR name IS DISTINCT FROM lag(name) OVER track
              OR popularity IS DISTINCT FROM lag(popularity) OVER track AS opens
    FROM ${timed_snapshots}
    WINDOW track AS (PARTITION BY track_id ORDER BY fetched_at)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY track_id ORDER BY fetched_at) AS number
    FROM compared)
SELECT track_id, number::INTEGER AS version_no, name, popularity, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY track_id ORDER BY number) AS valid_to,
       count(*) AS n_snapshots
FROM numbered
GROUP BY track_id, number, name, popularity

SELECT *, n_skipped / nullif(n_rated, 0) AS skip_rate,
       skip_rate / (nullif(sum(n_skipped) OVER (), 0) / sum(n_rated) OVER ()) AS relative_rate
FROM (SELECT artist_name, count(*) AS n_plays, count(skipped) AS n_rated,
             count(*) FILTER (skipped) AS n_skipped
      FROM ${dated_history}
      WHERE artist_name <> ''
      GROUP BY artist_name)

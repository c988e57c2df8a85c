SELECT listener_id,
       nullif(try_cast(regexp_extract(album_release_date, '^\d{4}') AS INTEGER), 0) // 10 * 10
           AS release_decade,
       count(*) AS n_plays, count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS play_share,
       avg(popularity) AS mean_popularity
FROM ${dated_history}
LEFT JOIN ${first_snapshots} USING (track_id)
GROUP BY listener_id, release_decade

SELECT p.listener_id, p.page,
       'plays_' || strftime(min(p.played_at), '%Y%m%d_%H%M%S') || '.json' AS batch_name,
       count(*) AS n_items, sum(coalesce(len(p.track.artists), 0))::BIGINT AS n_credits,
       to_json({'items': list({'played_at': f.played_at, 'track': f.track} ORDER BY p.place)})
           ::VARCHAR AS body
FROM ${paged_feed} AS p
JOIN play_feed AS f USING (feed_id)
GROUP BY p.listener_id, p.page

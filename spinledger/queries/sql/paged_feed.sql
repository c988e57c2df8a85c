-- The validly timed feed rows with their size and their place in the listener's pages.
SELECT feed_id, listener_id, track, time AS played_at,
       epoch_ms(date_trunc('millisecond', time)) AS played_ms,
       strlen(to_json({'played_at': text, 'track': track})) AS n_bytes,
       row_number() OVER (PARTITION BY listener_id ORDER BY time DESC, feed_id) - 1 AS place,
       place // 50 AS page
FROM (SELECT feed_id, listener_id, track, played_at AS text,
             try_cast(played_at AS TIMESTAMPTZ) AS time
      FROM play_feed)
WHERE time IS NOT NULL AND text >= '0001'
  AND regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?Z')

WITH plays AS (SELECT *, (source = 'current', played_at) AS precedence FROM ${dated_history}),
by_id AS (
    SELECT * FROM plays AS p
    ANTI JOIN plays AS o
        ON o.listener_id = p.listener_id AND o.track_id = p.track_id AND p.track_id <> ''
        AND abs(epoch_us(o.played_at) - epoch_us(p.played_at)) < 1000000
        AND o.precedence < p.precedence)
SELECT * EXCLUDE (day, month_start, precedence)
FROM by_id AS p
ANTI JOIN by_id AS o
    ON o.listener_id = p.listener_id
    AND o.artist_name = p.artist_name AND p.artist_name <> ''
    AND o.track_name = p.track_name AND p.track_name <> ''
    AND abs(epoch_us(o.played_at) - epoch_us(p.played_at)) < 1000000
    AND o.precedence < p.precedence

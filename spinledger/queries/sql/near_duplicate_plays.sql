WITH history AS ${dated_history}
SELECT p.listener_id, p.played_at AS polled_at, e.played_at AS exported_at, p.track_id,
       epoch_us(p.played_at) - epoch_us(e.played_at) AS gap_us
FROM history AS p
JOIN history AS e ON e.listener_id = p.listener_id AND e.track_id = p.track_id
WHERE p.source = 'current' AND e.source = 'historical' AND p.track_id <> ''
  AND abs(gap_us) < 1000000
QUALIFY row_number() OVER (
    PARTITION BY p.listener_id, p.played_at ORDER BY abs(gap_us), e.played_at) = 1

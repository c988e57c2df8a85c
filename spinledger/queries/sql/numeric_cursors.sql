-- Both cursors of each listener as numbers, or null.
SELECT listener_id,
       try_cast(regexp_extract(starting_ms, '^\s*(\d{1,14})\s*$', 1) AS BIGINT) AS start_ms,
       try_cast(regexp_extract(current_ms, '^\s*(\d{1,14})\s*$', 1) AS BIGINT) AS old_ms
FROM poll_cursors

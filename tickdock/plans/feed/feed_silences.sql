WITH signs AS (
    SELECT session_id, opened_at AS seen FROM feed_sessions
    UNION SELECT session_id, closed_at FROM feed_sessions WHERE closed_at IS NOT NULL
    UNION SELECT session_id, received_at FROM feed_frames
), gaps AS (
    SELECT session_id, lag(seen) OVER (PARTITION BY session_id ORDER BY seen) AS silent_from,
        seen AS silent_until, epoch_us(silent_until) - epoch_us(silent_from) AS us
    FROM signs
)
SELECT session_id, producer_id, silent_from, silent_until, us / 1e6 AS seconds,
    silent_until IS NOT DISTINCT FROM closed_at AS until_close
FROM gaps JOIN feed_sessions USING (session_id)
WHERE hello.heartbeat AND us > 30000000

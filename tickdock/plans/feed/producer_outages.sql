WITH spans AS (
    SELECT producer_id, session_id, opened_at, greatest(opened_at, coalesce(closed_at,
        (SELECT max(received_at) FROM feed_frames f WHERE f.session_id = s.session_id))) AS ended_at
    FROM feed_sessions s
), gaps AS (
    SELECT later.producer_id, max(earlier.ended_at) AS down_from, later.opened_at AS down_until,
        min(later.session_id) AS next_session_id, epoch_us(down_until) - epoch_us(down_from) AS us
    FROM spans later
    JOIN spans earlier ON earlier.producer_id = later.producer_id
        AND earlier.opened_at < later.opened_at
    GROUP BY later.producer_id, later.opened_at
)
SELECT producer_id, down_from, down_until, us / 1e6 AS seconds, next_session_id,
    us // 5000000 AS retry_waits
FROM gaps
WHERE us > 0

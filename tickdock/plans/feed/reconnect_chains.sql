WITH RECURSIVE sessions AS (
    SELECT session_id, prev_session_id, count(DISTINCT frame_no) AS frames
    FROM feed_sessions LEFT JOIN feed_frames USING (session_id)
    GROUP BY ALL
), reached AS (
    SELECT session_id, session_id AS root_session_id, 0::BIGINT AS reconnects,
        frames AS frames_so_far
    FROM sessions
    WHERE prev_session_id IS NULL OR prev_session_id NOT IN (SELECT session_id FROM feed_sessions)
    UNION ALL
    SELECT sessions.session_id, root_session_id, reconnects + 1, frames_so_far + frames
    FROM reached JOIN sessions ON sessions.prev_session_id = reached.session_id
)
SELECT session_id, root_session_id, reconnects, frames_so_far
FROM feed_sessions LEFT JOIN reached USING (session_id)

WITH quotes AS (
    SELECT * FROM (
        SELECT * FROM @frame_messages JOIN feed_sessions USING (session_id)
        UNION ALL BY NAME
        SELECT * FROM @log_messages
    )
    WHERE type = 'quote' AND kind_of['symbol_id'] = 'string' AND kind_of['time_exchange'] = 'string'
        AND kind_of['sequence'] = 'integer' AND try_cast(sequence AS BIGINT) IS NOT NULL
), matched AS (
    SELECT sent.session_id, topic, sent.frame_no, count(logged.log_offset) AS matches
    FROM (SELECT * FROM quotes WHERE frame_no IS NOT NULL) sent
    LEFT JOIN (SELECT * FROM quotes WHERE frame_no IS NULL) logged
        USING (topic, symbol_id, row_key, sequence)
    GROUP BY ALL
)
SELECT session_id, topic, count(*) AS quotes,
    count(*) FILTER (matches = 0) AS lost,
    count(*) FILTER (matches = 1) AS delivered_once,
    count(*) FILTER (matches > 1) AS duplicated,
    min(frame_no) FILTER (matches = 0) AS first_lost_frame
FROM matched
GROUP BY ALL

WITH classed AS (
    SELECT session_id, CASE
        WHEN frame_no IS NULL THEN NULL
        WHEN fault IS NOT NULL THEN 'unreadable'
        WHEN type = 'heartbeat' AND hello.heartbeat THEN 'heartbeats'
        WHEN (kind_of['type'] = 'string' AND list_contains(hello.subscribe_data_type, type))
            IS NOT TRUE THEN 'wrong_type'
        WHEN len(hello.subscribe_filter_asset_id) > 0 AND (kind_of['symbol_id'] = 'string'
            AND list_contains(hello.subscribe_filter_asset_id, base_asset || '/' || quote_asset))
            IS NOT TRUE THEN 'wrong_pair'
        ELSE 'wanted'
    END AS class
    FROM feed_sessions
    LEFT JOIN @frame_messages USING (session_id)
    LEFT JOIN market_symbols USING (symbol_id)
)
SELECT session_id,
    count(*) FILTER (class = 'unreadable') AS unreadable,
    count(*) FILTER (class = 'heartbeats') AS heartbeats,
    count(*) FILTER (class = 'wrong_type') AS wrong_type,
    count(*) FILTER (class = 'wrong_pair') AS wrong_pair,
    count(*) FILTER (class = 'wanted') AS wanted
FROM classed
GROUP BY session_id

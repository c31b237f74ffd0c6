WITH compared AS (
    SELECT w.row_key, s.row_key IS NULL AS absent, concat_ws(',',
        if(w.ask_price IS DISTINCT FROM s.ask_price, 'ask_price', NULL),
        if(w.ask_size IS DISTINCT FROM s.ask_size, 'ask_size', NULL),
        if(w.bid_price IS DISTINCT FROM s.bid_price, 'bid_price', NULL),
        if(w.bid_size IS DISTINCT FROM s.bid_size, 'bid_size', NULL),
        if(w.sequence IS DISTINCT FROM s.sequence, 'sequence', NULL),
        if(w.symbol_id IS DISTINCT FROM s.symbol_id, 'symbol_id', NULL),
        if(w.type IS DISTINCT FROM s.type, 'type', NULL)) AS unequal
    FROM @quote_topic_landings w LEFT JOIN keyed_store s ON w.row_key = s.row_key
    WHERE recency = 1
)
SELECT row_key,
    CASE WHEN absent THEN 'missing' WHEN unequal = '' THEN 'ok' ELSE 'differs' END AS status,
    if(absent, '', unequal) AS differing
FROM compared

WITH written AS (SELECT * FROM @quote_topic_landings WHERE recency = 1)
SELECT row_key, ask_price, ask_size, bid_price, bid_size, symbol_id, sequence, type, 'log' AS origin
FROM written
UNION ALL
SELECT row_key, ask_price, ask_size, bid_price, bid_size, symbol_id, sequence, type, 'store'
FROM keyed_store ANTI JOIN written USING (row_key)

SELECT row_key, ask_price, ask_size, bid_price, bid_size, symbol_id, sequence, type
FROM @quote_topic_landings
WHERE recency = 1

SELECT request_id, asked.row_key, stored.row_key IS NOT NULL AS found,
    ask_price, ask_size, bid_price, bid_size, stored.symbol_id, sequence, type
FROM read_requests asked LEFT JOIN keyed_store stored ON asked.row_key = stored.row_key

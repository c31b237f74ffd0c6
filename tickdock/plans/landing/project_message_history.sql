SELECT topic, partition_no, log_offset,
    row_key, ask_price, ask_size, bid_price, bid_size, symbol_id, sequence, type
FROM @log_messages
WHERE topic IN ('crypto-topic', 'crypto_price') AND reason IS NULL

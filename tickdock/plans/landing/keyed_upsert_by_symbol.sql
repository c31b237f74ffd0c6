SELECT row_key, ask_price, ask_size, bid_price, bid_size, symbol_id, sequence, type,
    count(*) OVER same_key AS writes
FROM @log_messages
WHERE reason IS NULL AND type = 'quote' AND symbol_id <> '' AND kind_of['time_exchange'] = 'string'
WINDOW same_key AS (PARTITION BY symbol_id, row_key)
QUALIFY row_number() OVER (same_key ORDER BY log_offset DESC, partition_no DESC, topic DESC) = 1

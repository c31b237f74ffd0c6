SELECT row_key, ask_price, ask_size, bid_price, bid_size, symbol_id, sequence, type,
    partition_no, log_offset
FROM (
    SELECT * FROM @quote_topic_landings
    UNION ALL BY NAME
    SELECT * FROM @recovered_messages WHERE topic = 'crypto-topic'
)
QUALIFY row_number() OVER (
    PARTITION BY row_key ORDER BY log_offset DESC, partition_no DESC, item_no DESC) = 1

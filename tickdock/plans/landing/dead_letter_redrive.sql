SELECT topic, partition_no, log_offset, item_no, row_key, symbol_id, type
FROM @recovered_messages

SELECT topic, partition_no, log_offset, log_time, reason, message
FROM @log_messages
WHERE reason IS NOT NULL

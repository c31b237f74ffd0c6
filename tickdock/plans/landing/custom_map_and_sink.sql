SELECT partition_no, log_offset, length(message)::VARCHAR AS mapped
FROM @log_records
WHERE topic = 'crypto-topic' AND message IS NOT NULL

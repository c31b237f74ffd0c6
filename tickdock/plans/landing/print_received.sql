SELECT partition_no, log_offset, 'Received: ' || message AS line
FROM @log_rows
WHERE topic = 'crypto-topic' AND message IS NOT NULL

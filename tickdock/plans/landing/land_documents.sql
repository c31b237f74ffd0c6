SELECT partition_no, log_offset, concat_ws('/', topic, partition_no, log_offset) AS id, message
FROM @log_records
WHERE topic = 'crypto-topic' AND message IS NOT NULL

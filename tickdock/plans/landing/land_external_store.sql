SELECT partition_no, log_offset, CASE
    WHEN message IS NULL THEN 'no_value'
    WHEN length(message) > 1000 THEN 'refused'
    ELSE 'stored'
END AS outcome, message
FROM @log_records
WHERE topic = 'crypto-topic'

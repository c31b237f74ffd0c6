WITH ends AS (
    SELECT partition_no, max(log_offset) AS last_offset
    FROM topic_log WHERE topic = 'crypto-topic' GROUP BY partition_no
)
SELECT partition_no, log_offset AS source_offset,
    coalesce(last_offset, -1) + row_number() OVER (PARTITION BY partition_no ORDER BY log_offset)
        AS new_offset,
    log_time, message
FROM @log_records LEFT JOIN ends USING (partition_no)
WHERE topic = 'crypto_price'

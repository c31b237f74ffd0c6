-- The records of the quote topic that land. Those with recency 1 hold their key in the end.
SELECT *,
    row_number() OVER (PARTITION BY row_key ORDER BY log_offset DESC, partition_no DESC) AS recency
FROM @log_messages
WHERE topic = 'crypto-topic' AND reason IS NULL

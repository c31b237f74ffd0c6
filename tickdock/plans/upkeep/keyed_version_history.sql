SELECT partition_no, log_offset, row_key, symbol_id,
    row_number() OVER writes AS version_no,
    lead(partition_no) OVER writes AS next_partition_no,
    lead(log_offset) OVER writes AS next_log_offset
FROM @quote_topic_landings
WINDOW writes AS (PARTITION BY row_key ORDER BY log_offset, partition_no)

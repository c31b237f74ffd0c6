SELECT topic, partition_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    count(*) AS records,
    sum(copies - 1)::BIGINT AS repeated_rows,
    last_offset - first_offset + 1 - records AS missing_offsets,
    count(*) FILTER (msg_value IS NULL) AS null_values,
    count(*) FILTER (octet_length(msg_key) = 0) AS empty_keys,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(log_time) AS first_time, max(log_time) AS last_time
FROM (SELECT *, count(*) AS copies FROM topic_log GROUP BY ALL)
GROUP BY topic, partition_no

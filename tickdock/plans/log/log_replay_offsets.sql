WITH hours AS (
    SELECT topic, partition_no,
        make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(log_time)))))
            AS hour_start,
        min(log_offset) AS first_offset, max(log_offset) + 1 AS end_offset
    FROM topic_log
    GROUP BY ALL
)
SELECT *, (
    SELECT min(log_offset) FROM topic_log l
    WHERE l.topic = h.topic AND l.partition_no = h.partition_no AND log_time >= hour_start
) AS start_offset
FROM hours h

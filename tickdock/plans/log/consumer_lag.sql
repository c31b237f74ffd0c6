SELECT commit_id, consumer, topic, partition_no, end_offset,
    if(end_offset < next_offset, 0, end_offset - next_offset) AS offsets_behind,
    coalesce(next_offset < lag(next_offset) OVER (
        PARTITION BY consumer, topic, partition_no ORDER BY committed_at, commit_id), false)
            AS rewound
FROM (
    SELECT *, (
        SELECT max(log_offset) + 1 FROM topic_log l
        WHERE l.topic = c.topic AND l.partition_no = c.partition_no AND log_time <= committed_at
    ) AS end_offset
    FROM consumer_commits c
)
